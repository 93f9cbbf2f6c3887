"""A stored vector index that grows by appending.

Vectors lie in one folder per batch and k-means cell. Adding a batch writes new
files only, and a search reads just the cells that are near its films. A film
that is added again counts with its last vector.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.vectors import CellIndex, nearest_in_cells, probes_for_recall
from marquee.session import stored

ROWS = "movie_id long, embedding array<float>, batch int, cell int"
CELLS = "cell int, centroid array<double>, metric string"


class VectorIndex:
    """The index under ``path``; open a stored one by naming its folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @classmethod
    def create(cls, vectors: DataFrame, path: str) -> "VectorIndex":
        """Start an index in a new folder with the rows ``(movie_id, embedding)``; without any, the first batch added sets the cells."""
        index = cls(vectors.sparkSession, path)
        index.spark.createDataFrame([], CELLS).write.parquet(f"{index.path}/cells")
        index.spark.createDataFrame([], ROWS).write.partitionBy("batch", "cell").parquet(f"{index.path}/vectors")
        index.add(vectors)
        return index

    def _cells(self) -> CellIndex | None:
        known = self.spark.read.schema(CELLS).parquet(f"{self.path}/cells")
        return None if known.isEmpty() else CellIndex.load(self.spark, f"{self.path}/cells")

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(ROWS).parquet(f"{self.path}/vectors")

    def add(self, vectors: DataFrame) -> None:
        """Append one vector per film; rows without an id or a vector are left out."""
        vectors = stored(vectors.select("movie_id", F.col("embedding").cast("array<float>").alias("embedding")).dropna(), "added_vectors")
        if vectors.isEmpty():
            return
        cells = self._cells()
        if cells is None:
            cells = CellIndex.train(vectors, round(math.sqrt(vectors.count())))
            cells.save(self.spark, f"{self.path}/cells", mode="append")
        last = self._rows().agg(F.max("batch")).first()[0]
        placed = vectors.withColumns({"batch": F.lit(0 if last is None else last + 1), "cell": F.get(cells.nearest_cells(1), 0)})
        placed.hint("rebalance", "cell").write.mode("append").partitionBy("batch", "cell").parquet(f"{self.path}/vectors")

    def vectors(self) -> DataFrame:
        """Every film's last vector, with its batch and cell.

        Only ids are compared to find replaced vectors, and only those of later batches.
        """
        rows = self._rows()
        newest = rows.filter("batch > 0").groupBy("movie_id").agg(F.max("batch").alias("newest"))
        replaced = rows.select("movie_id", "batch").join(newest, "movie_id").filter("batch < newest").select("movie_id", "batch")
        return rows.join(replaced, ["movie_id", "batch"], "left_anti")

    def search(self, films: DataFrame, k: int = 10, n_probe: int | None = None) -> DataFrame:
        """``(movie_id, rank, neighbor_id, similarity)``: the ``k`` nearest other films by cosine of each of ``films``.

        Each film is compared with the vectors of its ``n_probe`` nearest cells, by
        default as many as a sample of the films needs to find its exact neighbours.
        """
        films = films.select("movie_id", "embedding").dropna()
        cells, known = self._cells(), self.vectors()
        if cells is None:
            return self.spark.createDataFrame([], "movie_id long, rank int, neighbor_id long, similarity double")
        n_probe = n_probe or probes_for_recall(known, cells, k, films=films)
        own = ["movie_id", "embedding", F.col("movie_id").alias("lbl")]
        queries = stored(films.select(F.explode(cells.nearest_cells(n_probe)).alias("cell"), *own), "searched_cells")
        searched = [row["cell"] for row in queries.select("cell").distinct().collect()]
        return nearest_in_cells(known.filter(F.col("cell").isin(searched)).select("cell", *own), queries, k)
