"""Keys for rows whose ids are shared by different texts.

The repeat operators send what they find back to documents by id.  If an id
stands for several texts, each of them needs a key of its own, or it would be cut
where another one repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import dense_positions
from tessera.session import work_dir
from tessera.sources.sinks import snapshot_stage


def key_by_text(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that differs between rows of different id or text.

    That is the id column itself if no id has two texts.  Otherwise a column is added
    that numbers the (id, text) pairs, smaller ids first; it is null where the id is.
    Equal rows share a key.
    """
    code = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    pairs = docs.select(F.col(id_col).cast("long").alias("id"), code.alias("code")).where("id IS NOT NULL")
    if pairs.groupBy("id").agg(F.min("code").alias("least"), F.max("code").alias("most")).where("least <> most").isEmpty():
        return docs, id_col
    taken = {c.lower() for c in docs.columns}
    own_id, own_code, key = (next(n for n in (f"{stem}_{i}" for i in range(len(taken) + 1)) if n not in taken) for stem in ("pair_id", "pair_code", "row_key"))
    numbers = dense_positions(pairs.distinct(), [F.asc("id"), F.asc("code")], key).select(F.col("id").alias(own_id), F.col("code").alias(own_code), key)
    numbers = snapshot_stage(numbers, work_dir(docs.sparkSession, "row_keys"))
    same = (F.col(id_col).cast("long") == F.col(own_id)) & (code == F.col(own_code))
    return docs.join(numbers, same, "left").select(*docs.columns, key), key
