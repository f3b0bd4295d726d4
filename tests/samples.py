"""Sample input tables for tests. All names, IDs and malformed records are synthetic."""

import csv
import io
import random

from reelbase.schemas import AWARD_EXPORT_SCHEMA, LISTING_EXPORT_SCHEMA
from tests.tables import Rows, timestamp_at, records

EXAMPLE = {
    "movie_listings": records(
        "movie_id movie_name year genre rating director director_id star star_id votes",
        (
            "t1",
            "Alpha",
            2001,
            "Drama, Music",
            8.0,
            "Ann, Bo",
            "d1,d2",
            "Sam, Tay",
            "s1,s2",
            100,
        ),
        ("t2", "Alpha", 2015, "Drama", 7.0, "Ann", "d1", "Sam", "s1,s9", 10),
        ("t3", "Beta", 2010, "Musical", 9.0, "Ann", "d1", "Tay", "s2", 50),
        ("t4", "Gamma", 1990, "Film Noir", None, "Cy", "d3", None, None, 5),
        ("t4", "Gamma", 1990, "Film Noir", None, "Cy", "d3", None, None, 6),
    ),
    "award_entries": records(
        "nomid ceremony year category canonicalcategory film filmid name nomineeids winner",
        (
            "n1",
            74,
            "2001",
            "PICTURE",
            "BEST PICTURE",
            "Alpha",
            "t1",
            "Alpha",
            "p1",
            True,
        ),
        ("n2", 74, "2001", "ACTOR", "BEST ACTOR", "Alpha", "t1", "Sam", "s1", False),
        ("n3", 74, "2001", "ACTOR", "BEST ACTOR", "Alpha", "t1", "Tay", "s2", None),
        ("n4", 63, "1990", "SOUND", None, "Gamma", "t4", "Uma", None, False),
        ("n5", 74, "2001", "HONORARY", "HONORARY", None, None, "Sam", "s1", True),
    ),
}
"""A dataset small enough to compute every expected result by hand."""

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
FILM_FRAMES = "\N{FILM FRAMES}"

_MOVIE_IDS = [None, "", " m1", "M1", "m" * 20, "m" * 21, *(f"m{n}" for n in range(40))]
_PERSON_IDS = [
    "",
    " ",
    "p1\t",
    "P1",
    "p" * 70,
    "p" * 71,
    *(f"p{n}" for n in range(150)),
]
_NAMES = [
    "",
    " ",
    "Ann",
    "ann",
    "Bo\n",
    "Élo",
    FILM_FRAMES,
    "\N{FULLWIDTH TILDE}",
    "Cy",
    "Dee",
]
_GENRES = [
    "",
    "Drama",
    "drama",
    "Music",
    "Musical",
    "Film Noir",
    *(f"Genre {n}" for n in range(8)),
]
_TITLES = [
    *(
        None,
        "",
        " ",
        "Alpha",
        " ALPHA\t",
        f"alpha{NO_BREAK_SPACE}",
        "Al pha",
        "Béta",
        "BÉTA",
    ),
    *(
        "100% Wool",
        "a_b",
        "back\\slash",
        'Say "When", Then',
        "two\nlines",
        "Nan",
        "x",
        "t" * 101,
    ),
    *(f"{FILM_FRAMES} reel", "Фильм", *(f"Title {n}" for n in range(25))),
]
_MISSPELT_TITLES = [
    "Alpah",
    "Alphaa",
    "lpha",
    "Beta",
    "y",
    "xy",
    "фильма",
    "x reel",
    "Title 100",
]
_RATINGS = [None, 1.0, 6.9, 7.0, 7.1, 7.4, 7.5, 8.0, 8.3, 9.9, 10.0]
_NEW_RATINGS = [None, -9.95, -9.94, -0.05, 0.04, 7.25, 7.35, 9.94, 9.95, 999.99]
_SEARCH_TERMS = [
    *(None, "", "ALPHA", "%", "_", "\\", "100%"),
    *("t_t%2", "o_l", f"{FILM_FRAMES}_r", "É", "("),
]
_NUMERIC_STRINGS = [
    "12.0",
    "12.5",
    "-3",
    "+3",
    " 3",
    "1e3",
    "7,5",
    "99.95",
    "2147483648",
    "NA",
    "5.",
]
_WINNER_STRINGS = [
    None,
    "True",
    " YES ",
    "y",
    "1.0",
    "untrue",
    "won",
    "t",
    "0",
    "N/A",
    "Winner\t",
]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate all input tables from small pools of edge-case values so keys often collide."""
    generator = _SampleGenerator(seed)
    return {
        "movie_listings": generator.with_copies(
            [generator.listing() for _ in range(90)]
        ),
        "award_entries": [generator.entry(f"n{i}") for i in range(80)],
        "listing_csv": generator.export(
            LISTING_EXPORT_SCHEMA.names, generator.listing_record
        ),
        "award_csv": generator.export(
            AWARD_EXPORT_SCHEMA.names, generator.award_record
        ),
        "listing_deliveries": generator.events(
            "delivery_id", "collected_at", generator.delivery, 40
        ),
        "movie_changes": generator.events(
            "change_id", "changed_at", generator.movie_change, 300
        ),
        "credit_changes": generator.events(
            "change_id", "changed_at", generator.credit_change, 200
        ),
        "award_changes": generator.events(
            "change_id", "changed_at", generator.award_change, 200
        ),
        "lookup_requests": generator.events(
            "request_id", "requested_at", generator.request, 120
        ),
        "audit_log": [generator.log_entry(3 * i) for i in range(40)],
        "saved_views": [generator.view(i) for i in range(24)],
    }


class _SampleGenerator(random.Random):
    def any_of(self, *values):
        return self.choice(values)

    def list_of(self, pool: list[str]) -> str | None:
        if self.random() < 0.1:
            return None
        return self.any_of(",", ", ", " ,").join(
            self.choices(pool, k=self.randint(1, 3))
        )

    def with_copies(self, rows: Rows) -> Rows:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def events(self, id_col: str, time_col: str, make_event, count: int) -> Rows:
        rows = [
            {id_col: n, time_col: timestamp_at(self.randint(0, 60)), **make_event()}
            for n in range(count)
        ]
        return self.with_copies(rows)

    def listing(self) -> dict:
        return {
            "movie_id": self.choice(_MOVIE_IDS),
            "movie_name": self.choice(_TITLES),
            "year": self.any_of(
                None, -5, 1999, 2000, 2000, 2009, 2010, 2019, 2**31 - 1
            ),
            "certificate": self.any_of(None, "", "PG"),
            "runtime": self.any_of(None, "90 min", "1,200 min", "long"),
            "genre": self.list_of(_GENRES),
            "rating": self.choice(_RATINGS),
            "director": self.list_of(_NAMES[:4]),
            "director_id": self.list_of(_PERSON_IDS[:25]),
            "star": self.list_of(_NAMES),
            "star_id": self.list_of(_PERSON_IDS),
            "votes": self.any_of(None, -(2**31), 0, 5, 5, 2**31 - 1),
            "gross_in_dollars": self.any_of(None, 1, 2**40),
        }

    def delivery(self) -> dict:
        movie_id = self.any_of(self.choice(_MOVIE_IDS), "new1", "new2", None)
        return self.listing() | {
            "movie_id": movie_id,
            "genre": self.list_of(["Drama", "A", "Z"]),
        }

    def entry(self, nomid: str | None) -> dict:
        film = self.choice(_TITLES + _MISSPELT_TITLES)
        return {
            "nomid": nomid,
            "ceremony": self.any_of(None, 1, 2, 3, 2**40),
            "year": self.any_of(None, "", "1947", "1947/48", "2015", "2020"),
            "class": self.any_of(None, "Acting"),
            "canonicalcategory": self.any_of(None, "", "BEST ACTOR", "SOUND"),
            "category": self.any_of(None, "", "ACTOR", "actor", "SOUND"),
            "film": film,
            "filmid": self.choice([*_MOVIE_IDS, "unlisted"]),
            "name": self.any_of(None, film, "Ann"),
            "nomineeids": self.any_of(None, "", "p1", "p1,p2", "p2, p2", "p" * 151),
            "winner": self.any_of(None, False, True),
        }

    def movie_change(self) -> dict:
        action = self.any_of(
            "INSERT", "INSERT", "UPDATE_RATING", "DELETE", "insert", "REVIEW"
        )
        return self.listing() | {"action": action, "rating": self.choice(_NEW_RATINGS)}

    def credit_change(self) -> dict:
        return {
            "action": self.any_of(
                "ADD_DIRECTOR", "REMOVE_STAR", "REMOVE_STAR", "remove_star"
            ),
            "movie_id": self.choice(_MOVIE_IDS[:10]),
            "person_id": self.choice([None, *_PERSON_IDS[:40]]),
            "person_name": self.choice([None, *_NAMES]),
        }

    def award_change(self) -> dict:
        return self.entry(None) | {
            "action": self.any_of(
                "ADD_NOMINEE", "RENAME_NOMINEE", "DELETE_FILM", "delete_film"
            ),
            "nominee_type": self.any_of(None, "PERSON", "t" * 20, "t" * 21),
        }

    def request(self) -> dict:
        pools = {
            "movie": _MOVIE_IDS,
            "director_id": _PERSON_IDS[:30],
            "director": _NAMES,
            "actor": _NAMES,
            "nominee": ["", "p1", "p1,p2", "p2"],
        }
        kind = self.choice(list(pools))
        return {"kind": kind, "lookup_key": self.choice([None, *pools[kind]])}

    def log_entry(self, log_id: int) -> dict:
        return {
            "log_id": log_id,
            "action": self.any_of(None, "INSERT MOVIE", "DELETE MOVIE"),
            "status": self.any_of(None, "SUCCESS"),
            "log_time": self.any_of(
                None,
                timestamp_at(-1441),
                timestamp_at(-1440),
                timestamp_at(-1),
                timestamp_at(0),
            ),
        }

    def view(self, view_id: int) -> dict:
        return {
            "view_id": view_id,
            "year_from": self.any_of(None, None, -100, 2009, 2010, 3000),
            "year_to": self.any_of(None, None, 1999, 2009, 2**31 - 1),
            "min_rating": self.any_of(None, 0.0, 7.5),
            "genres": self.any_of(
                None, [], [None], [""], ["Music", "Music"], [None, "Film Noir"]
            ),
            "only_winners": self.any_of(None, False, True),
            "search_text": _SEARCH_TERMS[view_id % len(_SEARCH_TERMS)],
        }

    def listing_record(self) -> dict:
        column = self.any_of("year", "rating", "votes", "gross_in_dollars", "runtime")
        return self.listing() | {column: self.choice(_NUMERIC_STRINGS)}

    def award_record(self) -> dict:
        nomid = self.choice([None, "NA", *(f"n{n}" for n in range(50))])
        ceremony = self.any_of(None, "7", "7", self.choice(_NUMERIC_STRINGS))
        return self.entry(nomid) | {
            "winner": self.choice(_WINNER_STRINGS),
            "ceremony": ceremony,
        }

    def export(self, columns: list[str], make_record) -> Rows:
        lines = [" , ".join(columns).upper()]
        for _ in range(100):
            buffer, values = io.StringIO(), make_record()
            quoting = self.any_of(csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
            csv.writer(buffer, quoting=quoting).writerow(
                values[name] for name in columns
            )
            line = buffer.getvalue().removesuffix("\r\n")
            malformed_lines = [
                "",
                line + ",",
                line[: len(line) // 2],
                line + '"',
                '"' + line,
            ]
            lines.append(self.choice(malformed_lines) if self.random() < 0.2 else line)
        return [
            {
                "record_id": 10 + n,
                "file_name": "a.csv",
                "record_no": n,
                "record_text": line,
            }
            for n, line in enumerate(lines)
        ]
