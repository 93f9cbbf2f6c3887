"""What the people of a film did before it.

Films are numbered by release date. Each person's films become bitmaps over
these numbers, one per 32,768 films, and a film's relatives are the union of its
people's bitmaps: a busy person costs one bit for each film, never a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.ranking import running_total
from marquee.session import stored

#: Bits of one bitmap, and films that one task looks at together.
BITS, FILMS = 32_768, 512


def _task(films: int) -> Column:
    return F.pmod(F.xxhash64("movie_id"), F.lit(max(1, -(-films // FILMS)))).cast("int")


def _counted(values: pa.Table, films: pa.Table) -> pa.Table:
    """Number of earlier relatives, and number and sum of their values, for films with bitmaps over the same range."""
    place = (values["item"].to_numpy() - 1) % BITS
    value = np.zeros((BITS, 2))
    known = values["value"].is_valid().to_numpy()
    value[place[known]] = np.stack((np.ones(known.sum()), values["value"].drop_null().to_numpy()), axis=1)
    earlier, valued = np.zeros(len(films), dtype=np.int64), np.zeros((len(films), 2))
    for i, (bits, before) in enumerate(zip(films["related"], films["before"].to_numpy(), strict=True)):
        held = np.flatnonzero(np.unpackbits(np.frombuffer(bits.as_py(), dtype=np.uint8), bitorder="little"))
        held = held[held < before]
        earlier[i], valued[i] = len(held), value[held].sum(axis=0)
    return pa.table({"movie_id": films["movie_id"], "earlier": earlier, "n_valued": valued[:, 0].astype(np.int64), "total": valued[:, 1]})


def track_record(films: DataFrame, credits: DataFrame) -> DataFrame:
    """``(movie_id, n_people, n_earlier, n_earlier_roi, mean_roi)`` for ``films(movie_id, release_date, value)``.

    ``n_earlier`` counts the films of an earlier date that share a person with
    a film, each once; ``n_earlier_roi`` and ``mean_roi`` those of them with a
    ``value``. Films without a date are left out and never count; a null person
    links nothing.
    """
    dated = stored(running_total(films.filter("release_date is not null"), ["release_date", "movie_id"], name="item"), "numbered_films")
    first = dated.groupBy("release_date").agg(F.min("item").alias("first"))
    dated, n = dated.join(first, "release_date"), dated.count()
    people = stored(credits.filter("person_id is not null").select("movie_id", "person_id").distinct()
                    .join(dated.select("movie_id", "item", "first"), "movie_id"), "film_people")
    bucket = F.floor((F.col("item") - 1) / BITS)
    held = people.groupBy("person_id", bucket.alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("item")).alias("films"))
    before = F.col("first") - 1 - F.col("bucket") * BITS
    related = (people.select("movie_id", "first", "person_id").join(held, "person_id").filter(before > 0)
               .groupBy("movie_id", "bucket").agg(F.bitmap_or_agg("films").alias("related"), F.first(before).alias("before"))
               .withColumn("task", _task(n)))
    values = (dated.select(bucket.alias("bucket"), "item", F.col("value").cast("double").alias("value"))
              .withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-n // FILMS)) - 1)))))
    found = (values.groupBy("bucket", "task").cogroup(related.groupBy("bucket", "task"))
             .applyInArrow(_counted, "movie_id long, earlier long, n_valued long, total double")
             .groupBy("movie_id").agg(*[F.sum(c).alias(c) for c in ("earlier", "n_valued", "total")]))
    return (dated.select("movie_id").join(people.groupBy("movie_id").agg(F.count("*").alias("people")), "movie_id", "left").join(found, "movie_id", "left")
            .select("movie_id", F.coalesce("people", F.lit(0)).alias("n_people"), F.coalesce("earlier", F.lit(0)).alias("n_earlier"),
                    F.coalesce("n_valued", F.lit(0)).alias("n_earlier_roi"), F.when(F.col("n_valued") > 0, F.col("total") / F.col("n_valued")).alias("mean_roi")))
