"""Earlier films of the same people, against a direct count with one very busy person."""

import datetime as dt
import random
from collections import defaultdict

from marquee.operators import talent


def test_track_record_of_busy_people(spark, monkeypatch):
    monkeypatch.setattr(talent, "FILMS", 100)
    rng = random.Random(2)
    day = dt.datetime(2000, 1, 1)
    films = [(i, None if i % 50 == 0 else day + dt.timedelta(days=rng.randrange(200)), rng.choice([None, 0.5, -1.0, 3.0])) for i in range(400)]
    credits = [(i, p) for i in range(400) for p in {rng.randrange(300) for _ in range(4)}] + [(i, 999) for i in range(0, 400, 3)]
    credits += credits[:50] + [(7, None), (12345, 3)]
    people, by_person = defaultdict(set), defaultdict(set)
    for film, person in credits:
        if person is not None and film < 400:
            people[film].add(person)
            by_person[person].add(film)
    expected = {}
    for film, date, _ in films:
        if date:
            earlier = {o for p in people[film] for o in by_person[p] if films[o][1] and films[o][1] < date}
            values = [films[o][2] for o in earlier if films[o][2] is not None]
            expected[film] = (len(people[film]), len(earlier), len(values), round(sum(values) / len(values), 9) if values else None)
    got = talent.track_record(spark.createDataFrame(films, "movie_id long, release_date timestamp, value double"),
                              spark.createDataFrame(credits, "movie_id long, person_id long")).collect()
    assert {r.movie_id: (r.n_people, r.n_earlier, r.n_earlier_roi, r.mean_roi if r.mean_roi is None else round(r.mean_roi, 9)) for r in got} == expected
