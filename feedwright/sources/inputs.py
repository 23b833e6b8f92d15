"""Read input tables, each a Parquet file or folder named ``<table>.parquet``. Folders may be partitioned."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.files import FileSystem
from feedwright.functions.time import to_utc
from feedwright.sources import schemas


class _InputTable(cached_property):
    """A cached property that reads the table of the same name, so its files are listed only once."""

    def __init__(self, schema: str) -> None:
        super().__init__(lambda inputs: inputs.read(self.attrname))
        self.schema = schema


@dataclass
class Inputs:
    """The tables of an input folder.

    ``setup`` filters the feeds to one setup, and ``since`` and ``until`` are inclusive bounds on the run date of the
    nightly feeds. ``landed_before`` excludes rows that landed at or after that time. These filters are pushed down
    to the Parquet scan.
    """

    spark: SparkSession
    folder: str
    setup: str | None = None
    since: date | None = None
    until: date | None = None
    landed_before: datetime | None = None

    item_feed = _InputTable(schemas.ITEM_FEED)
    customer_feed = _InputTable(schemas.CUSTOMER_FEED)
    shipping_feed = _InputTable(schemas.SHIPPING_FEED)
    erp_responses = _InputTable(schemas.ERP_RESPONSES)
    feed_pages = _InputTable(schemas.FEED_PAGES)
    item_master = _InputTable(schemas.ITEM_MASTER)
    item_prices = _InputTable(schemas.ITEM_PRICES)
    customer_master = _InputTable(schemas.CUSTOMER_MASTER)
    order_lines = _InputTable(schemas.ORDER_LINES)
    sync_logs = _InputTable(schemas.SYNC_LOGS)
    master_setups = _InputTable(schemas.MASTER_SETUPS)
    discount_levels = _InputTable(schemas.DISCOUNT_LEVELS)
    lookup_docs = _InputTable(schemas.LOOKUP_DOCS)

    @classmethod
    def schema_of(cls, table_name: str) -> str:
        """Return the declared schema of a table."""
        return getattr(cls, table_name).schema

    def path_of(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        return self.narrow(
            self.spark.read.schema(self.schema_of(table_name)).parquet(
                self.path_of(table_name)
            )
        )

    def read_stream(self, table_name: str, max_bytes_per_batch: int) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        path = self.path_of(table_name)
        if FileSystem(self.spark, path).is_file(path):
            # The file stream source requires a folder or a glob; braces turn a single file path into a glob.
            path = f"{self.folder}/{{{table_name}.parquet}}"
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        stream_options = {
            "maxBytesPerTrigger": max_bytes_per_batch,
            "maxFileAge": "36500d",
        }
        return self.narrow(
            self.spark.readStream.schema(self.schema_of(table_name))
            .options(**stream_options)
            .parquet(path)
        )

    def documents(self, doctype: str) -> DataFrame:
        """Return the lookup documents of the given type."""
        return self.lookup_docs.filter(F.col("doctype") == doctype)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Apply the setup, run date and landing time filters, skipping any whose column is absent."""
        if self.setup is not None and "master_name" in df.columns:
            df = df.filter(F.col("master_name") == self.setup)
        if self.since is not None and "run_date" in df.columns:
            df = df.filter(F.col("run_date") >= self.since)
        if self.until is not None and "run_date" in df.columns:
            df = df.filter(F.col("run_date") <= self.until)
        if self.landed_before is not None and "landed_at" in df.columns:
            df = df.filter(F.col("landed_at") < to_utc(self.landed_before))
        return df
