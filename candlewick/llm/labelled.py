"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import materialize

#: Labelled documents that a classifier is fitted on at most.
MAX_LABELLED = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], key: str = "doc_id", text: str = "text",
                    limit: int = MAX_LABELLED) -> DataFrame:
    """``key, text`` and the label columns of at most ``limit`` labelled documents.

    The choice depends on the keys alone.  Rows with a null label are left
    out.  The chosen labels are broadcast, their number being bounded.
    """
    chosen = (labels.select(key, *columns).dropna().dropDuplicates([key])
              .orderBy(F.xxhash64(key), key).limit(limit))
    return materialize(docs.select(key, F.coalesce(text, F.lit("")).alias(text)).join(F.broadcast(chosen), key), "labelled")
