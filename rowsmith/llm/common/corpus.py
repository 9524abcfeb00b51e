"""Input normalisation shared by all cross-document operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.names import column, columns_by_name
from rowsmith.llm.common.sieve import prefiltered_join
from rowsmith.runtime.scratch import materialize


class Corpus:
    """A table of documents with an integer id column and a text column.

    * Null text is treated as empty.
    * Rows with a null id are dropped, because results cannot reference them.
    * Rows are deduplicated by id. The row whose text sorts last is kept, with the other columns
      as a tie-breaker.
    * Other columns, whatever their names, are otherwise ignored and pass through unchanged.

    ``texts`` has the columns ``doc_id`` and ``text``, with no nulls or duplicate ids.
    """

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"):
        self._id_col, self._text_col = id_col, text_col
        self._rows = self._one_row_per_id(docs.where(column(id_col).isNotNull()))
        self.texts = self._rows.select(
            column(id_col).cast("long").alias("doc_id"),
            F.coalesce(column(text_col), F.lit("")).alias("text"),
        )

    def without(self, excluded: DataFrame) -> DataFrame:
        """Return the documents whose id is not in the ``doc_id`` column of ``excluded``."""
        ids = materialize(excluded.select("doc_id"), "dropped-ids").toDF(self._id_col)
        return prefiltered_join(self._rows, ids, self._id_col, "left_anti")

    def _one_row_per_id(self, docs: DataFrame) -> DataFrame:
        """Deduplicate by id, counting ids first to avoid shuffling the text of unique rows."""
        key = column(self._id_col)
        counts = docs.groupBy(key.alias("id")).count()
        duplicate_ids = counts.where(F.col("count") > 1).select("id")
        if duplicate_ids.count() == 0:
            return docs
        duplicate_ids = materialize(duplicate_ids, "repeated-ids").toDF(self._id_col)
        row = F.struct(*columns_by_name(docs.columns))
        deduplicated = (
            prefiltered_join(docs, duplicate_ids, self._id_col, "left_semi")
            .groupBy(key.alias("id"))
            .agg(
                F.max_by(row, F.struct(column(self._text_col), F.to_json(row))).alias(
                    "row"
                )
            )
            .select("row.*")
        )
        return prefiltered_join(docs, duplicate_ids, self._id_col, "left_anti").union(
            deduplicated
        )
