"""Generate a small edge-case dataset. All names, files and records are synthetic and deliberately corrupted."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import week, write_extract
from tillworks.datasets import DATASETS

BLANK_VALUES = [None, "", "   "]
EDGE_CASE_STRINGS = [
    *BLANK_VALUES,
    "\t",
    "\N{NO-BREAK SPACE}",
    "Zo\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Zoe\N{COMBINING ACUTE ACCENT}",
    "\N{SHOPPING TROLLEY}",
    "\N{FULLWIDTH TILDE}",
    "comma, here",
    'a "quote"',
    "back\\slash\\",
    "two\r\nlines",
    "null",
    "x" * 5000,
]
EDGE_CASE_DATES = [
    *BLANK_VALUES,
    *(
        "2025-1-5",
        "05-01-2025",
        "2025/01/05",
        "2025-01-05 10:15:00",
        "2025-01-05 25:00:00",
        " 2025-01-05",
    ),
    *(
        "2025-01-05\n",
        "2025-02-30",
        "0000-01-01",
        "soon",
        "2024-02-29",
        "1500-03-01",
        "1970-01-01",
        "2052-07-04",
    ),
]
EDGE_CASE_PRICES = [
    *BLANK_VALUES,
    *"0 -0.0 -3 tbd 12,50 1,250.00 1250e-2 +3 5d .5 nan Infinity -Infinity 900".split(),
    " 7.25\t",
]
EDGE_CASE_QUANTITIES = [
    *BLANK_VALUES,
    *"0 -1 two 1.5 2.0 1e3 +2 002 2147483648".split(),
    " 4 ",
    "\N{FULLWIDTH DIGIT THREE}",
]


class _ShopDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(
        self,
        typical_values: list,
        edge_cases: list = EDGE_CASE_STRINGS,
        odd_share: float = 0.07,
    ):
        return self.random.choice(
            edge_cases if self.random.random() < odd_share else typical_values
        )

    def id(self, prefix: str, count: int) -> str | None:
        """Return a random ID, skewed towards low numbers so that IDs repeat and 0 is a hot key."""
        clean_id = f"{prefix}{int(count * self.random.random() ** 1.5)}"
        return self.pick(
            [clean_id],
            [
                *EDGE_CASE_STRINGS,
                *[clean_id.lower(), f" {clean_id}", f"{clean_id} "] * 4,
            ],
            0.05,
        )

    def day(self) -> str | None:
        return self.pick(
            [str(week(-4) + timedelta(days=self.random.randrange(110)))],
            EDGE_CASE_DATES,
            0.15,
        )

    def price(self) -> str | None:
        return self.pick(["2.5", "3.25", "4", "4.75", "12.50"], EDGE_CASE_PRICES)

    def fields(self, dataset: str) -> tuple:
        pick = self.pick
        city = self.pick(["Lund", "LUND ", "Orby"])
        if dataset == "customers":
            return (
                self.id("C", 40),
                pick(["Ama Voss", "ama vos", "Bo Quill"]),
                city,
                pick(["East"]),
                self.day(),
            )
        if dataset == "products":
            category = pick(["Garden", "garden", "Bath", None])
            return (
                self.id("P", 20),
                pick(["Rake", "Mug", "Towel", "rake"], odd_share=0.3),
                category,
                self.price(),
            )
        if dataset == "stores":
            return (
                self.id("S", 6),
                pick(["Hall", "Depot"]),
                city,
                pick(["East"]),
                pick(["North", "NORTH", "South"]),
            )
        if dataset == "orders":
            status = pick(
                ["COMPLETED", "COMPLETED", "CANCELLED", "pending", " RETURNED"]
            )
            return (
                self.id("O", 300),
                self.id("C", 44),
                self.id("S", 7),
                self.day(),
                status,
            )
        quantity = pick(["1", "2", "3"], EDGE_CASE_QUANTITIES)
        return (
            pick([self.id("L", 9000)], ["N/A"], 0.2),
            self.id("O", 250),
            self.id("P", 22),
            quantity,
            self.price(),
        )

    def loaded(self, dataset: str, count: int) -> list[tuple]:
        load_dates = [week(i) + timedelta(days=i % 3) for i in range(12)]
        return [
            (*self.fields(dataset), self.random.choice(load_dates))
            for _ in range(count)
        ]

    def csv_text(self, dataset) -> str:
        columns = list(dataset.columns)
        edge_case_headers = [
            columns[::-1],
            columns[1:],
            columns[:-1],
            [*columns, "a.b", "", "a.b", columns[0]],
        ]
        header = self.pick(
            [columns], [*edge_case_headers, [name.upper() for name in columns]], 0.3
        )
        lines = [",".join(header)]
        for _ in range(self.random.randrange(8)):
            values = dict(zip(columns, self.fields(dataset.name)))
            cells = [values.get(name, "7") or "" for name in header]
            quoted_cells = ['"' + cell.replace('"', '""') + '"' for cell in cells]
            line = ",".join(
                quoted if set(cell) & set(',"') else self.pick([cell, quoted], [cell])
                for cell, quoted in zip(cells, quoted_cells)
            )
            lines.append(
                self.pick(
                    [line],
                    ["", "  ", lines[0], f"{line},", "short", f'"open,{line}', ",,,,"],
                    0.2,
                )
            )
        newline = self.random.choice(["\n", "\r\n", "\r"])
        text = (
            self.pick([""], ["\N{BYTE ORDER MARK}", newline], 0.2)
            + newline.join(lines)
            + self.random.choice(["", newline])
        )
        return self.pick([text], ["", "\N{BYTE ORDER MARK}", " \n"])

    def moment(self) -> datetime:
        return datetime(2025, 4, 1, tzinfo=UTC) + timedelta(
            hours=6 * self.random.randrange(30)
        )

    def uploads(self) -> list[dict]:
        load_dates = ["2025-04-01", "2025-04-02", "2025-04-03"]
        edge_case_dates = ["2025-04-09", "2025-02-30", "2025-4-1"]
        edge_case_names = [
            "_f{}.csv",
            ".f{}.csv",
            "f{}.csv.bak",
            "a b+%41[{}].csv",
            "F{}.CSV",
        ]
        files = []
        for file_index in range(90):
            dataset = self.random.choice(DATASETS)
            content = self.csv_text(dataset)
            for copy_index in range(self.pick([1], [3], 0.1)):
                load_date = self.pick(load_dates, edge_case_dates, 0.15)
                name_template = self.pick(["f{}.csv"], edge_case_names, 0.2)
                folder = self.pick(
                    [f"{dataset.name}/load_date={load_date}"],
                    [dataset.name, f"old/load_date={load_date}", ".."],
                )
                path = (
                    f"raw/{folder}/{name_template.format(f'{file_index}-{copy_index}')}"
                )
                files.append(
                    {
                        "file_path": path,
                        "uploaded_at": self.moment(),
                        "content": content,
                    }
                )
        return files

    def events(self) -> list[dict]:
        jobs = ["orders_validation", "validation_cleanup", "xvalidation", None]
        states = ["SUCCEEDED", "FAILED", None]
        events = [
            dict(
                event_id=event_id,
                event_time=self.moment(),
                job_name=self.pick(jobs),
                run_id="r",
                state=state,
            )
            for event_id, state in enumerate(self.random.choices(states, k=70))
        ]
        return events + events[::4]

    def run_timestamp(self) -> str:
        return f"2025-0{self.random.randint(1, 3)}-1{self.random.randrange(4)}T06:00:00"

    def audit_entries(self) -> list[dict]:
        summaries = [
            "a, b: 3; c: 10",
            "c: 4; c: 7",
            "x: y: 5",
            "c: -1; c: many; c:2",
            "",
            None,
            "c: " + "9" * 19,
        ]
        entries = []
        for entry_id in range(120):
            record = {
                "dataset": self.pick(["orders", "stores", None]),
                "run_timestamp": self.pick([self.run_timestamp()], [None]),
                "source_path": self.pick(["/a", "/a", "/b", "/c"]),
                "valid_rows": self.pick([entry_id], [None, "many"]),
                "invalid_rows": 2**40,
                "invalid_reason_summary": self.random.choice(summaries),
                "status": self.pick(
                    ["SUCCESS", "SUCCESS", "FAILED"], ["success", None]
                ),
                "error_message": self.pick([None], odd_share=0.3),
            }
            payload = json.dumps(
                {name: value for name, value in record.items() if value is not None}
            )
            malformed_payloads = [None, "", "no json", payload[:-1], payload[:-9]]
            malformed_payloads += [
                f"{payload} and more",
                f"[{payload}]",
                payload.replace('"', "'"),
            ]
            entries.append(
                {
                    "entry_id": entry_id,
                    "audit_json": self.pick([payload], malformed_payloads, 0.25),
                }
            )
        return entries + entries[::5]

    def line_items(self) -> list[dict]:
        amounts = [1.0, 2.0]
        edge_case_amounts = [None, 0.0, -1.0, float("nan")]
        return [
            {
                "l_orderkey": self.random.randrange(12),
                "l_partkey": self.pick([1, 2, 3], [None]),
                "l_linenumber": self.pick([1, 2, 3], [None]),
                "l_quantity": self.pick(amounts, edge_case_amounts, 0.2),
                "l_extendedprice": self.pick(amounts, edge_case_amounts, 0.2),
                "l_shipdate": self.random.choice([datetime(2025, 1, 1), None]),
            }
            for _ in range(200)
        ]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    generator = _ShopDataGenerator(seed)
    row_counts = {
        "customers": 160,
        "products": 90,
        "stores": 24,
        "orders": 600,
        "order_items": 2000,
    }
    write_extract(
        output_dir,
        **{name: generator.loaded(name, count) for name, count in row_counts.items()},
    )
    tables = {
        "csv_uploads": generator.uploads(),
        "job_events": generator.events(),
        "audit_archive": generator.audit_entries(),
        "lineitem": generator.line_items(),
        "orders": [{"o_orderkey": key} for key in range(10)],
        "part": [{"p_partkey": key} for key in (2, 3)],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)
