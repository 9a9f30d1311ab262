"""Generate a synthetic test dataset in which nearly every row is an edge case."""

import json
from datetime import timedelta
from random import Random

import pyarrow
from pyarrow import parquet

from strongroom import schemas
from tests.samples import LOAD_TS_BY_DAY, make_arrow_table

IDS = [*range(-3, 40), 2**31, 2**62, None]
NAMES = [
    "Ada",
    " ada ",
    "Bo|",
    "Cy\nNew",
    '"Di", 霧',
    "",
    None,
    "Unknown",
    "Ed" + " " * 300,
]
STATUSES = ["Alive", "Alive", "Dead", "Dead", "unknown", "alive", " Dead", "", None]
SPECIES = [
    "Human",
    "human",
    " Human",
    "Älien",
    "älien",
    "Robot",
    "unknown",
    " ",
    "",
    None,
]
PLACES = [
    *(
        "Terra",
        "TERRA",
        " Terra ",
        "Terra\t",
        "Terra\u00a0",
        "Tera",
        "Terras",
        "Terr🛸",
        "Torra",
    ),
    *(
        "Z\u00e9d",
        "Ze\u0301d",
        "A",
        "b",
        "Unknown",
        "unknown",
        " ",
        "",
        None,
        "p" * 255 + "  ",
    ),
    *(f"Moon {number}" for number in range(12)),
]
CREATED_TIMESTAMPS = [
    *(
        "2024-01-27T08:07:21.228Z",
        "2024-02-29T23:59:59.999Z",
        "1582-10-10T00:00:00.000Z",
    ),
    *(
        "2023-02-29T00:00:00.000Z",
        "2024-03-01T24:00:00.000Z",
        "2024-03-01T10:00:60.000Z",
    ),
    *("2024-03-01T10:00:00.000Z\n", "٢٠٢٤-03-01T10:00:00.000Z", "2024-03-01", "", None),
]
OVERSIZED_VALUES = {
    "name": "🛸" * 256,
    "status": " " * 100 + "x",
    "species": "s" * 256,
    "image": "i" * 501,
    "origin_name": "o" * 256,
    "location_name": "o" * 255 + "x",
    "location_url": "u" * 501,
}
MALFORMED_PAGES = [
    *(
        None,
        "",
        " ",
        "<html>Bad gateway</html>",
        "[]",
        "null",
        '{"info": {"next": null}, "res',
    ),
    '{"info": {"next": null}, "results": []} trailing',
    '{"info": {"next": null}, "results": {}}',
    '{"info": {"Next": null}, "results": []}',
    '{"info": "next", "results": []}',
    '{"info": {"next": "x"}, "Results": []}',
]
URL_TEMPLATES = [f"f{feed % 32}/{{page}}" for feed in range(35)]
URL_TEMPLATES += ["f{page}/{page}", "f2/1", "%s{}{page}"]


class EdgeCaseGenerator(Random):
    """Sample rows from a few edge-case values, so key collisions and repeated versions are common."""

    def character(self, id):
        gender, character_type = self.choice(
            [
                ("Male", "a|b"),
                ("Male|a", "b"),
                ("Female", ""),
                ("Female", None),
                (None, " "),
            ]
        )
        episode_ids = self.sample(range(30), self.choice([0, 1, 1, 2, 3, 7, 22]))
        episodes = [
            self.choice(["e{}", "e{}", " e{} ", "e{},"]).format(n) for n in episode_ids
        ]
        row = {
            "id": id,
            "name": self.choice(NAMES),
            "status": self.choice(STATUSES),
            "species": self.choice(SPECIES),
            "type": character_type,
            "gender": gender,
            "image": self.choice(["img", "", None]),
            "episode": self.choice(
                [",".join(episodes), ",".join(episodes * 2), None, "e1"]
            ),
            "url": f"char/{id}",
            "created": self.choice(CREATED_TIMESTAMPS),
        }
        for role in ("origin", "location"):
            row[f"{role}_name"] = location = self.choice(PLACES)
            url = f"loc/{(PLACES.index(location) + self.choice([0] * 30 + [1])) // 2}"
            row[f"{role}_url"] = self.choice([url, f" {url}", "", None])
        if self.random() < 0.04:
            row.update([self.choice(list(OVERSIZED_VALUES.items()))])
        return row

    def snapshots(self):
        base_rows = {id: self.character(id) for id in IDS}
        all_columns = schemas.STAGING.names
        change_sets = [
            (),
            (),
            ("gender", "type"),
            ("status",),
            ("location_name",),
            all_columns,
        ]
        rows = []
        for day, size in enumerate([50, 40, 2, 60, 45], 1):
            for id in self.choices(IDS, k=size):
                variant = self.character(id)
                delay = timedelta(hours=self.choice([0, 1, 2, 24, 25, 200]))
                row = {
                    **base_rows[id],
                    **{name: variant[name] for name in self.choice(change_sets)},
                }
                rows.append(
                    {
                        "load_ts": LOAD_TS_BY_DAY[day],
                        "arrived_at": LOAD_TS_BY_DAY[day] + delay,
                        **row,
                    }
                )
        record_seqs = self.sample(range(1 << 23), len(rows))
        return self.with_copies(
            [{"record_seq": n, **row} for n, row in zip(record_seqs, rows)]
        )

    def record(self):
        flat_row = self.character(self.choice(IDS))
        record = {name: flat_row.get(name) for name in schemas.RECORD.names}
        for role in ("origin", "location"):
            location = {
                "name": flat_row[f"{role}_name"],
                "url": flat_row[f"{role}_url"],
            }
            record[role] = self.choice([location, location, {"name": "Nowhere"}, None])
        record["episode"] = self.choice(
            [["e1", "e2", "e1"], ["e3"], [""], [], None, ["e1", None]]
        )
        return record

    def json_record(self):
        schema_drifts = [
            {},
            {},
            {"origin": "Terra"},
            {"location": [1]},
            {"episode": "e1"},
            {"Name": 1},
        ]
        record = {**self.record(), **self.choice(schema_drifts)}
        return {name: value for name, value in record.items() if self.random() < 0.95}

    def body(self, page_number, page_count):
        if self.random() < 0.12:
            return self.choice(MALFORMED_PAGES)
        cursors = [f"p{page_number + 1}"] * 6 + [
            None,
            "",
            f"p{self.randrange(page_count)}",
            f"p{page_number - 1}",
        ]
        records = [self.json_record() for _ in range(self.randrange(4))]
        return json.dumps(
            {"info": {"next": self.choice(cursors)}, "results": records},
            indent=self.choice([None, 1]),
            ensure_ascii=self.random() < 0.5,
        )

    def landed_pages(self):
        pages = [(n, self.body(n, 40)) for n in self.choices(range(40), k=50)]
        pages += enumerate(MALFORMED_PAGES, 35)
        return self.with_copies(
            [(id, f"p{n}", self.moment(), body) for id, (n, body) in enumerate(pages)]
        )

    def api_responses(self):
        requested_pages = [
            number for number in range(50) for _ in range(self.choice([1, 3, 4, 7, 7]))
        ]
        self.shuffle(requested_pages)
        outcomes = [
            (20, 200),
            (30000, 399),
            (30001, 200),
            (5, 400),
            (5, 429),
            (9, None),
        ]
        return [
            (id, f"p{n}", self.moment(), *self.choice(outcomes), self.body(n, 50))
            for id, n in enumerate(requested_pages)
        ]

    def numbered_responses(self):
        page_counts = [3, 3, 3, 5, 0, 1, -1, "3", 2.5, 2**31, None, True]
        urls = [f"f{feed}/{page}" for feed in range(30) for page in range(1, 5)] * 2
        outcomes = [(20, 200)] * 3 + [(30001, 200), (5, 500)]

        def make_body():
            page = {
                "info": {"pages": self.choice(page_counts)},
                "results": [{}] * self.randrange(3),
            }
            return (
                self.choice(MALFORMED_PAGES)
                if self.random() < 0.15
                else json.dumps(page)
            )

        return [
            (id, url, self.moment(), *self.choice(outcomes), make_body())
            for id, url in enumerate(urls)
        ]

    def record_lines(self):
        lines = [json.dumps(self.json_record()) for _ in range(30)]
        lines += [
            None,
            "",
            "7",
            "[{}]",
            "{}",
            '{"id": 1',
            '{"id": 1} {"id": 2}',
            "{'id': 1}",
        ]
        lines += [
            '{"origin": {"size": "big"}, "rating": 7.9, "big": 9223372036854775808}'
        ]
        return [(id, self.randrange(20), line) for id, line in enumerate(lines)]

    def moment(self):
        return LOAD_TS_BY_DAY[1] + timedelta(minutes=30 * self.randrange(12))

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 20)
        return self.sample(rows, len(rows))


def write_edge_case_data(output_dir, seed=1):
    """Write every input table of the named queries as a Parquet file."""
    generator = EdgeCaseGenerator(seed)
    characters = generator.with_copies(
        [generator.character(id) for id in generator.choices(IDS, k=60)]
    )
    tables = {
        "stg_characters": make_arrow_table(characters, schemas.STAGING),
        "character_snapshots": make_arrow_table(
            generator.snapshots(), schemas.SNAPSHOT
        ),
        "raw_characters": make_arrow_table(
            [generator.record() for _ in range(60)], schemas.RECORD
        ),
        "landed_pages": make_arrow_table(generator.landed_pages(), schemas.LANDED_PAGE),
        "api_responses": make_arrow_table(
            generator.api_responses(), schemas.API_RESPONSE
        ),
        "crawl_starts": make_arrow_table(
            [(id, f"p{id % 55}") for id in range(60)], schemas.CRAWL_START
        ),
        "record_lines": make_arrow_table(generator.record_lines(), schemas.RECORD_LINE),
        "numbered_feeds": make_arrow_table(
            enumerate(URL_TEMPLATES), schemas.NUMBERED_FEED
        ),
        "numbered_responses": make_arrow_table(
            generator.numbered_responses(), schemas.API_RESPONSE
        ),
        "customer": pyarrow.table(
            {
                "c_custkey": [1, 2],
                "c_name": [" Ada", None],
                "c_nationkey": [None, 7],
                "c_mktsegment": ["a|b", ""],
            }
        ),
        "orders": pyarrow.table({"o_orderkey": [1, 2, 3], "o_custkey": [2, 9, None]}),
        "lineitem": pyarrow.table(
            {
                "l_orderkey": [1, 1, 4, 4],
                "l_partkey": [5, 5, None, 6],
                "l_suppkey": [1, 1, 2, None],
            }
        ),
    }
    for name, table in tables.items():
        parquet.write_table(table, f"{output_dir}/{name}.parquet")
