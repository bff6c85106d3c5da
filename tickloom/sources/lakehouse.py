"""Catalog tables and checkpoints for a warehouse backed by an object store."""

from dataclasses import dataclass, field

from tickloom.sources.tables import CatalogTable


@dataclass(frozen=True)
class ObjectStore:
    """An S3-compatible store, accessed through Hadoop's ``s3a`` connector.

    If no keys are set, the connector uses its default credential chain (e.g. an instance role).
    If no endpoint is set, it uses the region's default endpoint.
    """

    endpoint: str | None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    region: str | None = None

    def settings(self) -> dict[str, str]:
        """Return the S3A settings. TLS is enabled unless the endpoint starts with ``http://``."""
        is_plain_http = (self.endpoint or "").startswith("http://")
        options = {
            "endpoint": self.endpoint,
            "endpoint.region": self.region,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            # Self-hosted stores lack virtual-hosted-style bucket addressing.
            "path.style.access": "true",
            "connection.ssl.enabled": str(not is_plain_http).lower(),
        }
        return {
            f"spark.hadoop.fs.s3a.{key}": value
            for key, value in options.items()
            if value
        }


@dataclass(frozen=True)
class Lakehouse:
    """A warehouse directory and its table catalog.

    Iceberg tables use a dedicated catalog called ``name`` and require the Iceberg runtime on the
    classpath. Tables in Spark's built-in formats use the session catalog, prefixed with ``name``.
    Set ``session_catalog_type`` (e.g. ``hive``) to let the session catalog hold Iceberg tables too.
    """

    warehouse: str
    name: str = "lake"
    table_format: str = "iceberg"
    store: ObjectStore | None = None
    session_catalog_type: str | None = None

    def settings(self) -> dict[str, str]:
        """Return the Spark settings required at session startup."""
        settings = self.store.settings() if self.store else {}
        if self.table_format != "iceberg":
            return settings
        # These classes are provided by Iceberg's Spark runtime.
        settings |= {
            "spark.sql.extensions": (
                "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions"
            ),
            f"spark.sql.catalog.{self.name}": "org.apache.iceberg.spark.SparkCatalog",
            f"spark.sql.catalog.{self.name}.type": "hadoop",
            f"spark.sql.catalog.{self.name}.warehouse": self.warehouse,
        }
        if self.session_catalog_type:
            settings |= {
                "spark.sql.catalog.spark_catalog": "org.apache.iceberg.spark.SparkSessionCatalog",
                "spark.sql.catalog.spark_catalog.type": self.session_catalog_type,
            }
        return settings

    def table(self, name: str) -> CatalogTable:
        """Return the catalog table with the given name."""
        if self.table_format == "iceberg":
            return CatalogTable(f"{self.name}.{name}", self.table_format)
        return CatalogTable(f"{self.name}_{name}", self.table_format, self._path(name))

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for the given streaming job."""
        return self._path(f"checkpoints/{job_name}")

    def _path(self, relative_path: str) -> str:
        return f"{self.warehouse.rstrip('/')}/{relative_path}"
