"""A persistent ledger of the latest submitted forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, LongType, StructType

from panelcast.columns import ENTITY
from panelcast.operators.submissions import current_forecasts
from panelcast.sources import schemas
from panelcast.sources.sinks import read_stored, write_by_period
from panelcast.sources.tables import table_path
from panelcast.streaming.winners import ChangeSet, DeduplicatedTable

_SCHEMA = StructType(
    [field for field in schemas.SUBMISSIONS if field.name != "sent_at"]
)


class SubmissionLedger:
    """The highest revision per model and period, stored under ``base_path`` and partitioned by period.

    Merges are idempotent and order-independent. Ledger partitions are rebuilt from a separate deduplicated table
    rather than from the ledger itself, so a failure partway through an overwrite loses no data.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, key_type: DataType = LongType()
    ):
        self._schema = schemas.with_stored_key_type(
            _SCHEMA, StructType().add(ENTITY, key_type)
        )
        self._spark = spark
        self._winners = DeduplicatedTable(base_path, current_forecasts)
        self._path = table_path(base_path, "ledger")

    def merge(self, submissions: DataFrame) -> None:
        """Upsert submissions into the ledger, rewriting only the affected period partitions."""
        self._winners.merge(submissions.select(*_SCHEMA.names), self._rebuild)

    def _rebuild(self, changes: ChangeSet) -> None:
        write_by_period(changes.winners.select(*_SCHEMA.names), self._path)

    def read(self) -> DataFrame:
        """Read the full ledger. Filters on the period benefit from partition pruning."""
        return read_stored(self._spark, self._path, self._schema)
