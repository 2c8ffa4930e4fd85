"""Small versions of the standard tables that cover the edge cases each column allows.

All data is synthetic, including the corrupted CSV.
"""

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from leanrows.readings import WIDE_TYPES

TEXTS = [
    *["", " ", "A ", "a", "High", "N/A", "None"],
    *["straße", "\u00e9", "e\u0301", "\uffee", "\U0001f600", "\ufeffx", "#1"],
    *[
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\slash",
        "end\\",
        '\\"',
        "two\nlines",
        "cr\ronly",
        "crlf\r\n",
        "\n",
        "A\n",
    ],
    *["tab\t", "nul\x00", "line\u2028sep", "next\x85line", "x" * 1_000],
]
NUMBER_TEXTS = [
    *[
        "+3",
        "07",
        "-0",
        "2E1",
        "1.",
        ".5",
        "1e400",
        "-1e39",
        "1e-60",
        "128",
        "-129",
        "40000",
        "9223372036854775808",
    ],
    *[
        "1.00000017881393432617187499",
        " 5",
        "5 ",
        "1d",
        "0x1F",
        "1_0",
        "\u0663",
        "Infinity",
        ".",
        "e5",
        "many",
    ],
]
TIME_TEXTS = [
    *["2020-03-08 02:30:00", "2020-02-29 23:59:59"],
    *["1582-10-10 00:00:00", "0001-01-01 00:00:00", "0000-01-01 00:00:00"],
    *[
        "2021-02-29 00:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01 00:00:60",
        "2020-1-1 00:00:00",
        "2020-01-01",
    ],
    *[
        "2020-01-01T00:00:00",
        "2020-01-01 00:00:00.5",
        " 2020-01-01 00:00:00",
        "2020-01-01 00:00:00\n",
        "",
    ],
]
NULL_TEXTS = ["", "NA", "N/A", "null", "NULL", "NaN", "nan", "None"]
BOUNDARY_VALUES = [30.0, 50.0, 30.0000001, 50.0000001, 2.5]
START = datetime(2020, 3, 7, 23)


class _EdgeCaseTableBuilder(random.Random):
    def mostly(
        self,
        default: object,
        edge_cases: Sequence[object],
        edge_case_rate: float = 0.08,
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def time(self) -> datetime:
        return START + timedelta(
            minutes=30 * self.randrange(200),
            microseconds=self.choice([0, 0, 1, 999_999]),
        )

    def reading(self) -> dict:
        category = self.mostly(
            self.choice("AAABCDEF"), [None, "INF", "EMPTY", "FLAT", *TEXTS], 0.3
        )
        missing = [None, math.nan]
        infinities = [math.inf, -math.inf] if category == "INF" else []
        signal = self.mostly(self.gauss(0, 1), [*missing, 0.0, -0.0, 9.0, -40.0, 4.0])
        return {
            "value_a": {"EMPTY": None, "FLAT": 0.1}.get(category, signal),
            "value_b": self.mostly(
                self.uniform(0, 100), [*missing, *infinities, *BOUNDARY_VALUES], 0.2
            ),
            "value_c": self.mostly(
                self.expovariate(0.2),
                [*missing, *infinities, *infinities, 20.0, -1.0],
                0.2,
            ),
            "value_d": self.mostly(
                self.gauss(50, 15), [*missing, math.inf, -999.0, 1e39], 0.2
            ),
            "value_e": self.mostly(
                1e6 + self.uniform(0, 10_000),
                [*missing, math.inf, -math.inf, 1000.0, 10_000.0],
            ),
            "category_a": category,
            "category_b": self.mostly(
                self.choice(["low", "high", "high"]), [None, *TEXTS]
            ),
            "category_c": f"region_{self.randrange(99)}",
            "status": self.mostly(
                self.choice(["active", "pending"]), [None, *TEXTS], 0.2
            ),
            "quantity": self.mostly(self.randint(1, 99), [None, -128, 127]),
            "score": self.mostly(self.randrange(990, 1000), [None, -32_768]),
            "priority": None,
            "is_flagged": self.mostly(
                self.choice(["True", "True", "False"]), [None, "true", "1", ""]
            ),
            "date_str": self.mostly(
                f"{self.time():%Y-%m-%d %H:%M:%S}", [None, *TIME_TEXTS], 0.2
            ),
        }

    def readings_wide(self) -> list[dict]:
        ids = sorted(
            {-(2**63), 2**63 - 1, *range(-500, 3_000, 2), *range(2**62, 2**62 + 1_200)}
        )
        rows = [{"row_id": row_id, **self.reading()} for row_id in ids]
        for row in rows[:3] + rows[1_850:2_900]:
            row["value_a"] = None
        for row in rows[700:1_750]:
            row.update(value_a=0.1, value_b=70.1)
        rows[650]["value_a"], rows[651]["value_a"] = 1e6, -1e6
        rows[5]["quantity"] = 128
        return rows

    def readings_compact(self) -> list[dict]:
        rows = self.readings_wide()
        for row in rows:
            flag = {"True": True, "False": False}.get(row["is_flagged"])
            row.update(quantity=self.randint(-128, 127), is_flagged=flag)
            row.update(date_ts=self.mostly(self.time(), [None], 0.35))
            row.update(value_d=None, priority=self.randint(1, 9))
        rows[100].update(value_a=-math.inf, category_a="INF")
        return rows

    def reading_feed(self) -> list[dict]:
        messages = []
        for delivery_id in range(400):
            boundary_id = self.choice(
                [self.randrange(-520, -400), 2**62 + self.randrange(1_150, 1_300)]
            )
            row_id = self.mostly(boundary_id, [-450], 0.3)
            message = {
                "delivery_id": delivery_id,
                "row_id": row_id,
                "sent_at": self.time(),
                **self.reading(),
            }
            message["value_a"] = self.mostly(
                message["value_a"], [math.inf, -math.inf], 0.02
            )
            message["category_c"] = self.mostly(message["category_c"], ["region_new"])
            message["status"] = self.mostly(
                message["status"], ["retired", "\U0001f601", "\ufffd"]
            )
            message.update(
                score=self.mostly(7, [32_767, 32_768]),
                priority=self.mostly(None, [300]),
            )
            messages += [message] * self.mostly(1, [2, 30], 0.05)
        return messages

    def field(self, name: str, edge_case_rate: float) -> str:
        value = self.reading().get(name)
        if name == "priority":
            text = self.mostly(str(self.randint(1, 9)), ["+3", "07", *NULL_TEXTS])
        elif name == "value_e":
            text = self.choice(NULL_TEXTS)
        elif name == "is_flagged":
            text = self.mostly(
                self.choice(["True", "tRUE", "false"]),
                ["fal\u017fe", "1", " true"],
                edge_case_rate,
            )
        elif name == "date_str":
            text = self.mostly("2020-03-08 02:30:00", TIME_TEXTS, edge_case_rate)
        elif WIDE_TYPES.get(name, "string") == "string":
            text = value or self.choice([*NULL_TEXTS, str(self.random())])
        else:
            text = self.mostly(str(value), NUMBER_TEXTS, edge_case_rate)
        needs_quotes = any(char in text for char in '",\r\n') or self.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def record(
        self, header: Sequence[str], edge_case_rate: float, malformed_rate: float
    ) -> str:
        fields = [self.field(name, edge_case_rate) for name in header]
        line = self.mostly(
            ",".join(fields), ["", " ", '""', ",".join(fields[:2])], edge_case_rate
        )
        malformed_lines = [
            line + ",",
            line + ',"x',
            line + '"',
            f'"{line}',
            f'a"b{line}',
            f'"a" {line}',
        ]
        malformed_lines += [line + "\rx", line[:25]]
        return self.mostly(line, malformed_lines, malformed_rate)

    def readings_csv(self) -> list[dict]:
        lines = [self.record(list(WIDE_TYPES), 0.03, 0.05) for _ in range(1_500)]
        lines += ["\ufeff1.5", "1,2\n3,4", "1,2\n", ",,,,,,,,,,,,,", lines[0]]
        return [
            {"line_no": 3 * index - 50, "line_text": line}
            for index, line in enumerate(lines)
        ]

    def csv_uploads(self) -> list[dict]:
        texts = [
            "",
            "\ufeff",
            "\n\r\n",
            "a,a\n1,2",
            'a,"a"',
            "a,A, a\n1,2,3",
            "\n\nvalue_a\n\n1\n\n",
        ]
        texts += ['a,,"b""\nc"\r\n,\r\n', '"', "a\n1\r", "a\n1\r2"]
        texts += [
            "\ufeff\ufeffscore\n1",
            '\ufeff"score"\n""',
            "NA\nNA",
            "a,b\n1,2,\n",
            "a\n,",
        ]
        texts += [
            "n\n" + "\n".join(f"v{n}" for n in range(count)) + "\nNA\nv0"
            for count in (99, 100)
        ]
        for row_count in [0, 1_000, 2_001, *[self.randrange(12) for _ in range(60)]]:
            column_count = 3 if row_count > 99 else self.randint(1, 17)
            header = self.sample(
                [*WIDE_TYPES, "remark", "meter_total", "Status"], column_count
            )
            records = [
                self.record(header, 0.05, 0.02 * (row_count < 99))
                for _ in range(row_count)
            ]
            line_end = self.choice(["\n", "\r\n"])
            text = line_end.join([",".join(header), *records])
            texts.append(
                self.mostly("", ["\ufeff"]) + text + self.choice(["", line_end])
            )
        return [
            {
                "upload_id": 7 * index,
                "file_name": self.choice(TEXTS),
                "received_at": self.time(),
                "csv_text": text,
            }
            for index, text in enumerate([*texts, texts[-1]])
        ]

    def device_extract(self) -> list[dict]:
        doubles = [
            None,
            math.nan,
            math.inf,
            -math.inf,
            -0.0,
            16_777_217.0,
            1e300,
            -1e39,
            5e-324,
            1e-46,
            3.4028234e38,
        ]
        rows = [
            {
                "record_id": index // 2,
                "device_id": self.mostly(
                    2**62 + self.randrange(150), [None, -1, -1, -1], 0.45
                ),
                "signal_db": self.choice([-128, 127, None]),
                "drift_steps": self.choice([-129, 0]),
                "retry_count": self.choice([128, 0]),
                "offset_ms": self.choice([-32_768, 32_767]),
                "buffer_len": self.choice([32_768, None]),
                "uptime_s": self.choice([-(2**31), 2**31 - 1]),
                "bytes_sent": self.mostly(self.randrange(2**63), [None, -5], 0.3),
                "channel_no": self.choice([1, None]),
                "slot_no": self.choice([2, None]),
                "gain": self.mostly(0.1, [None, math.nan], 0.4),
                "load_ratio": self.mostly(
                    self.random(), [None, math.nan] * 5 + [math.inf, -math.inf], 0.2
                ),
                "energy_j": self.mostly(self.uniform(-1e9, 1e9), doubles, 0.3),
                "temperature": self.choice([None, math.nan, -math.inf, 0.1, 1e-45]),
                "unit_price": self.choice(
                    [None, Decimal("-9999999999.99"), Decimal("0.10"), Decimal("0.00")]
                ),
                "is_test": self.choice([None, True, False]),
                "batch_day": self.choice([None, date(2020, 3, 8), date(9999, 12, 31)]),
                "loaded_at": self.mostly(
                    self.time(), [None, datetime(1, 1, 1), datetime(1582, 10, 10)]
                ),
                "unit_name": self.choice([None, *TEXTS]),
                "site_code": f"s{index % 99}",
                "model_code": f"m{index % 100}",
                "firmware": self.mostly(
                    f"f{index % 127}", ["", None], 0.1 * (index > 127)
                ),
                "serial_no": f"{self.choice(TEXTS)}{index}",
                "remark": self.mostly(
                    "".join(self.choices(TEXTS, k=3)), [None, "\\" * 3, '"\r\n' * 9_000]
                ),
                "raw_frame": self.choice([None, b"", b"\x00\xff"]),
                "fault_codes": self.choice([None, [], [None], [3, None, -1]]),
                "placement": self.choice(
                    [None, {}, {"rack": 1}, {"rack": -1, "shelf": 20}]
                ),
            }
            for index in range(600)
        ]
        return rows + rows[:40]

    def run_log(self) -> list[dict]:
        reports = []
        for run_id in range(500):
            total = self.mostly(
                self.uniform(1, 9), [None, math.nan, math.inf, 0.0, -2.0, 2.0, 3.0], 0.3
            )
            timing = {
                "load": self.choice([1.5, None, math.nan]),
                "Total": 1.0,
                "total": total,
            }
            name = self.mostly(
                self.choice(["slow", "fast", "fast"]),
                ["Slow", "slow ", "one|size", "", "\n"],
                0.2,
            )
            report = {
                "run_id": run_id,
                "suite_id": self.mostly(self.randrange(100), [0], 0.3),
                "run_name": name,
                "n_rows": (
                    700_000
                    if name == "one|size"
                    else self.choice([0, 500_000, 10_000_000])
                ),
                "timing": self.mostly(timing, [None, {}, {"load": 1.0}]),
                "finished_at": self.time(),
            }
            for metric in ("memory_mb", "memory_before_mb", "memory_after_mb"):
                report[metric] = self.mostly(
                    self.uniform(0, 99), [None, math.nan, math.inf], 0.3
                )
            reports += [report] * self.mostly(1, [2, 20], 0.05)
        return reports

    def narrowing_configs(self) -> list[dict]:
        return [
            {
                "config_id": config_id,
                "config_name": "made up",
                "downcast_floats": self.choice([None, True, False]),
                "downcast_ints": self.choice([None, True, False]),
                "convert_objects": self.choice([None, True, True, False]),
                "category_threshold": threshold,
            }
            for config_id, threshold in enumerate(
                [None, -1, 0, 1, 99, 100, 101, 128, 129, 2**31 - 1] * 2
            )
        ]

    def lineitem(self) -> list[dict]:
        def make_row() -> dict:
            ship_date = self.mostly(self.time(), [None])
            return {
                "l_orderkey": self.randrange(5),
                "l_linenumber": self.choice([1, 2, None]),
                "l_shipdate": ship_date,
            }

        return [make_row() for _ in range(1_200)] + [make_row()] * 800

    def documents(self) -> list[dict]:
        return [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate([None, *TEXTS])
        ]


TABLES = (
    "readings_wide readings_compact reading_feed readings_csv csv_uploads device_extract run_log narrowing_configs "
    "lineitem documents"
).split()


def write_tables(output_dir: Path, schema_dir: Path, empty: bool = False) -> None:
    """Write each table as three Parquet files in random row order, or with no rows if ``empty`` is set."""
    for name in TABLES:
        builder = _EdgeCaseTableBuilder(name)
        rows = [] if empty else getattr(builder, name)()
        builder.shuffle(rows)
        schema = pq.read_schema(schema_dir / f"{name}.parquet").remove_metadata()
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(rows[part::3], schema), path)
