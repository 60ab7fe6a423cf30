"""The crash tables as a lazily loaded bundle of DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; errors name the table and path."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        raise ValueError(f"cannot read table {name!r} from {path}: {exc}") from exc


class CrashTables:
    """The six crash tables, each read on first use.

    Built from a folder of ``<name>.parquet`` files or from DataFrames. Only
    the tables a query touches are ever opened, and every scan keeps Spark's
    column pruning and filter pushdown.
    """

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None,
                 _parent: CrashTables | None = None, _transform=None, **frames: DataFrame):
        unknown = set(frames) - set(TABLES)
        if unknown:
            raise ValueError(f"unknown crash tables: {sorted(unknown)}")
        self._spark = spark
        self._folder = folder
        self._parent = _parent
        self._transform = _transform
        self._frames: dict[str, DataFrame] = dict(frames)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> CrashTables:
        return cls(spark, folder)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in TABLES:
                raise ValueError(f"unknown crash table {name!r}")
            if self._parent is not None:
                self._frames[name] = self._transform(self._parent.table(name))
            elif self._folder is None:
                raise ValueError(f"crash table {name!r} was not supplied")
            else:
                self._frames[name] = read_table(self._spark, self._folder, name)
        return self._frames[name]

    def persist(self, names=None, level=None) -> CrashTables:
        """Keep the named tables (default: all opened so far) cached across queries.

        Opt-in, for a run that answers several questions over the same
        tables; the cache fills on first use and spills to disk when memory
        runs short. Call :meth:`unpersist` when the run is over.
        """
        from pyspark import StorageLevel

        level = level or StorageLevel.MEMORY_AND_DISK
        for name in names or list(self._frames):
            self._frames[name] = self.table(name).persist(level)
        return self

    def unpersist(self) -> CrashTables:
        """Release every cached table of this bundle."""
        for df in self._frames.values():
            df.unpersist()
        return self

    def map(self, fn) -> CrashTables:
        """A bundle whose tables are ``fn(table)``, applied lazily on use."""
        return CrashTables(self._spark, None, _parent=self, _transform=fn)

    @property
    def units(self) -> DataFrame:
        return self.table("units")

    @property
    def primary_person(self) -> DataFrame:
        return self.table("primary_person")

    @property
    def charges(self) -> DataFrame:
        return self.table("charges")

    @property
    def damages(self) -> DataFrame:
        return self.table("damages")

    @property
    def endorsements(self) -> DataFrame:
        return self.table("endorsements")

    @property
    def restrictions(self) -> DataFrame:
        return self.table("restrictions")
