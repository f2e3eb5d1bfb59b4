"""Column expressions and storage shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_run_dir

#: Texts handed to Python at a time where nothing is gained from more; bounds memory.
FEW_TEXTS = 1000
#: Bits of the filter in ``with_ids_in``: so many rows of 64 bits each.
FILTER_WORDS = 1 << 17


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _write(df: DataFrame, path: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df``, remove the shuffle files of the write, and read the rows back.

    Python functions get ``batch_rows`` rows at a time, or as many as the session says.
    """
    conf = df.sparkSession.conf
    wanted = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    if batch_rows:
        wanted["spark.sql.execution.arrow.maxRecordsPerBatch"] = str(batch_rows)
    before = {name: conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame, job: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps read the stored rows, so a lost executor never causes the
    steps before to run again.
    """
    return _write(df, f"{new_run_dir(df.sparkSession, job)}/rows", batch_rows)


class Scratch:
    """Tables that a job needs only until it is done.

    They lie in a new shared folder of their own, which is removed at the end of
    the ``with`` block. What the block returns must not read them.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, new_run_dir(spark, job)
        self.written, self.paths = 0, {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        self._remove(self.folder)

    def _remove(self, path: str) -> None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        files.delete(folder, True)

    def store(self, df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
        """Write ``df`` and read it back; it takes the place of the last table so named."""
        self.written += 1
        path = f"{self.folder}/{name}-{self.written}"
        stored = _write(df, path, batch_rows)
        if name in self.paths:
            self._remove(self.paths[name])
        self.paths[name] = path
        return stored


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a variant of it that no column of ``df`` bears."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def unit_hash(*cols: Column | str, seed: int = 0) -> Column:
    """A number in (0, 1) that depends on the columns' values and the seed only."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def _split_by_ids(df: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows whose ``key`` may be in ``ids``, the rows where it is not, and the ids.

    A bit filter of fixed size (``FILTER_WORDS`` rows at most, so it can be
    broadcast) decides where the rows are read.
    """
    other = ids.columns[0]
    w, m = free_name(df, "_word"), free_name(df, "_mask")
    word = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_WORDS)).cast("int")
    # shiftleft takes the distance as a column only in SQL text
    mask = lambda c: F.expr(f"shiftleft(1L, cast(pmod(xxhash64(`{c}`, 7L), 64) as int))")
    bits = ids.groupBy(word(other).alias(w)).agg(F.bit_or(mask(other)).alias(m))
    marked = df.join(F.broadcast(bits), word(key) == F.col(w), "left")
    maybe = F.coalesce(F.col(m).bitwiseAND(mask(key)) != 0, F.lit(False))
    exact = ids.select(F.col(other).alias(w)).distinct()
    return marked.filter(maybe).drop(w, m), marked.filter(~maybe).drop(w, m), exact


def with_ids_in(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in the single column of ``ids``.

    Only rows that pass a bit filter are shuffled for the exact semi-join, so
    most long texts stay where they are.
    """
    near, _, exact = _split_by_ids(df, ids, key)
    return near.join(exact, near[key] == exact[exact.columns[0]], "left_semi")


def without_ids_in(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is null or not in the single column of ``ids``."""
    near, apart, exact = _split_by_ids(df, ids, key)
    return apart.unionByName(near.join(exact, near[key] == exact[exact.columns[0]], "left_anti"))


def join_per_key(df: DataFrame, values: DataFrame, key: str, size: str) -> DataFrame:
    """``df`` with the columns of ``values``, which has one row for each ``key`` in ``df``.

    ``size`` names the column of ``values`` that counts the key's rows; it is
    dropped. Keys with over a thousandth of all rows, so fewer than a thousand
    keys, are joined by broadcast and the others by a shuffle. Both tables are
    read twice, so they should be stored. Null is a key like any other.
    """
    other = free_name(df, "_key")
    values = values.withColumnRenamed(key, other)
    bound = (values.agg(F.sum(size)).first()[0] or 0) / 1000
    often = F.broadcast(values.filter(F.col(size) > bound))
    same = df[key].eqNullSafe(values[other])
    settled = df.join(often, same)
    rest = df.join(often, same, "left_anti").join(values.filter(F.col(size) <= bound), same)
    return settled.unionByName(rest).drop(other, size)
