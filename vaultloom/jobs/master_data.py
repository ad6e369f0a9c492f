"""The user master table, maintained by upserting edits that may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vaultloom.session import configure_session
from vaultloom.sources.feeds import MASTER, MASTER_EDITS
from vaultloom.storage.keyed_table import KeyedTable


class UserMaster:
    """The `mdm_user` table, stored under `root`.

    Keeps the latest edit for each user, ordered by `edited_at`, then `edit_id`. A deleted user is
    retained as a tombstone so that an older edit cannot restore the record.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = KeyedTable(
            configure_session(spark),
            f"{root}/mdm_user",
            MASTER_EDITS.schema,
            keys=["id"],
            version=["edited_at", "edit_id"],
        )

    def add_records(self, records_df: DataFrame) -> None:
        """Merge the initial master records. Their version is null, so any edit overrides them."""
        edit_defaults = {
            "edit_id": lit(None),
            "edited_at": lit(None),
            "is_deleted": lit(False),
        }
        self.table.merge(records_df.withColumns(edit_defaults))

    def apply_edits(self, edits_df: DataFrame) -> None:
        """Merge a batch of inserts, updates and deletes."""
        self.table.merge(edits_df)

    def read(self) -> DataFrame:
        """Read the current, non-deleted records with the timestamp of their latest edit."""
        return (
            self.table.read()
            .where(~col("is_deleted"))
            .select(*MASTER.columns, "edited_at")
        )
