"""Input tables and their declared schemas. Each table is stored at ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from lakelearn.sources.folders import Folder

FEATURE_WIDTH = 32
EMBEDDING_WIDTH = 64

# Numeric member columns used as model features.
MEMBER_MEASURES = (
    "age",
    "tenure_days",
    "visits",
    "late_payments",
    "mean_spend",
    "distance_km",
)

# Approximate input bytes per core in each micro-batch when a stream processes a backlog.
BATCH_BYTES_PER_CORE = 512 << 20


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has a different type."""


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or folder. Rows with the same ``identity`` values are duplicates of one record."""

    name: str
    schema: str
    identity: tuple[str, ...] = ()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the declared columns without deduplicating."""
        return spark.read.schema(self.schema).parquet(
            self._locate(spark, data_dir).path
        )

    def read_distinct(
        self, spark: SparkSession, data_dir: str, *columns: str
    ) -> DataFrame:
        """Read the identity columns plus ``columns``, dropping duplicate rows.

        Duplicates are combined map-side before the shuffle, and downstream filters are pushed down to the scan.
        """
        return self.read(spark, data_dir).select(*self.identity, *columns).distinct()

    def read_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        location = self._locate(spark, data_dir)
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = (
            location.path
            if location.exists()
            else location.path.removesuffix("parquet") + "{parquet}"
        )
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(path)
        )

    def _locate(self, spark: SparkSession, data_dir: str) -> Folder:
        """Return the table's location after validating its schema, since Spark reads missing columns as nulls."""
        location = Folder(spark, str(data_dir)) / f"{self.name}.parquet"
        try:
            actual_types = {
                field.name: _type_name(field.dataType)
                for field in spark.read.parquet(location.path).schema
            }
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # Treat a folder with no data files yet as an empty table.
            return location
        mismatches = [
            f"{field.name} should be {_type_name(field.dataType)} but is {actual_types.get(field.name, 'missing')}"
            for field in StructType.fromDDL(self.schema)
            if actual_types.get(field.name) != _type_name(field.dataType)
        ]
        if mismatches:
            raise SchemaError(f"{location.path}: {'; '.join(mismatches)}")
        return location


def _type_name(data_type: DataType) -> str:
    # Whether Spark infers a Parquet timestamp with or without a time zone depends on the session config.
    return data_type.simpleString().replace("timestamp_ntz", "timestamp")


MEMBERS = InputTable(
    "members",
    "member_id bigint, tier string, district string, age int, tenure_days int, visits int, late_payments int, "
    "mean_spend double, distance_km double, fee_rate double, churned int, next_spend double",
)
TICKETS = InputTable(
    "tickets",
    "ticket_id bigint, member_id bigint, opened_at timestamp_ntz, received_at timestamp_ntz, body string, "
    "topic string",
    identity=("ticket_id",),
)
TOPIC_CORRECTIONS = InputTable(
    "topic_corrections",
    "correction_id bigint, ticket_id bigint, corrected_at timestamp_ntz, topic string",
    identity=("correction_id",),
)
FEATURE_VECTORS = InputTable(
    "feature_vectors",
    "vector_id bigint, created_at timestamp_ntz, features array<double>, label int",
)
PROBE_VECTORS = InputTable("probe_vectors", "probe_id bigint, features array<double>")
PRODUCTS = InputTable(
    "products",
    "product_id bigint, product_name string, category string, list_price double",
)
BASKET_LINES = InputTable(
    "basket_lines",
    "basket_id bigint, line_no bigint, store_id bigint, product_id bigint, quantity int, unit_price double, "
    "sold_at timestamp_ntz, received_at timestamp_ntz",
    identity=("basket_id", "line_no"),
)
PREDICTION_LOG = InputTable(
    "prediction_log",
    "request_id bigint, model_name string, served_at timestamp_ntz, received_at timestamp_ntz, predicted string, "
    "fraud_score double",
    identity=("request_id", "model_name"),
)
OUTCOMES = InputTable(
    "outcomes",
    "outcome_id bigint, request_id bigint, observed_at timestamp_ntz, actual string",
    identity=("outcome_id",),
)

# Warehouse tables owned by other teams. Only the columns used here are declared.
CUSTOMER = InputTable("customer", "c_custkey bigint, c_acctbal double")
PART = InputTable("part", "p_partkey bigint, p_brand string")
LINEITEM = InputTable(
    "lineitem",
    "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_quantity double, l_extendedprice double",
)
EVENTS = InputTable("events", "user_id bigint, ts timestamp_ntz, event_type string")
DOCUMENTS = InputTable("documents", "doc_id bigint, text string, lang string")
EMBEDDINGS = InputTable(
    "embeddings", "vec_id bigint, embedding array<float>, label int"
)
