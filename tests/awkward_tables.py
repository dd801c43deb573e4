"""Generate a small version of every table, dominated by edge-case values.

All data is synthetic, including the malformed files and documents.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet

TEXTS = [
    *[
        None,
        "",
        " ",
        " pad ",
        "plain",
        "Plain",
        "NULL",
        "null",
        "\\N",
        "#note",
        "%",
        "a_b",
        "17",
        "empid,age",
    ],
    *[",", '"', '""', 'a "b"', '",', "\\", "end\\", '\\"', "'"],
    *[
        "\t",
        "\r",
        "\n",
        "\r\n",
        "a\nb",
        "\n\n",
        "a\rb",
        "\x00",
        '\x00"',
        "\x1a",
        "\x85",
        "\u2028",
        "\ufeff",
    ],
    *["\u00e9", "e\u0301", "\uffff", "\U0001f600" * 10],
]
IDS = [
    None,
    -(2**63),
    -1001,
    -1000,
    -1,
    0,
    15,
    16,
    999,
    1000,
    2**24,
    2**53 + 1,
    2**63 - 1,
    *[7] * 6,
]
DATES = [None, date(1, 1, 1), date(1900, 1, 1), date(2024, 2, 29), date(9999, 12, 31)]
TIMESTAMPS = [
    None,
    datetime(1899, 12, 31, 23, 59, 59, 1),
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 1),
    # Falls in New York's daylight saving time gap.
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 15, 12, 0, 0, 120000),
    datetime(2024, 5, 31, 8),
]
NUMBER_TEXTS = [
    *[
        "0",
        "-0",
        "007",
        "-42",
        "2147483647",
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "0" * 30,
    ],
    *["", " 1", "1 ", "1\n", "+1", "-", "1.0", "1e3", "\u0661", "NULL"],
]
DATE_TEXTS = [
    "2024-02-29",
    "1582-10-10",
    "2023-02-29",
    "2024-2-9",
    "2024-13-01",
    "0000-01-01",
    "2024-02-29 ",
    "",
]
TIMESTAMP_TEXTS = [
    *[
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:00.5",
        "2024-01-01 00:00:00.123456",
        "2024-01-01 00:00:00.1234567",
    ],
    *[
        "2024-01-01 24:00:00",
        "2024-06-30 23:59:60",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.",
        "2024-01-01",
        "",
    ],
]
SCHEMA_NAMES = ["dbo", "dbo", "DBO", "h r"]
TABLE_NAMES = [
    "raw_src",
    "raw_src",
    "rawxsrc",
    "Raw_src",
    "a",
    "a.b",
    "a%b",
    "b_tmp",
    "back\\slash",
    "two\nlines",
]
PATTERNS = [
    "%",
    "%%",
    "raw_src",
    "raw%",
    "r%",
    "%_tmp",
    "%src",
    "%a%",
    "a%b",
    "a_b",
    "back\\%",
    "two%s",
    "a%a",
    "",
]
STATUSES = [
    "ready",
    "starting",
    "running",
    "RUNNING",
    "stopping",
    "stopped",
    "Stopped",
    "stopped",
    "failed",
]
REASONS = [
    None,
    "",
    "by user",
    "Stop Reason FULL_LOAD_ONLY_FINISHED",
    "full_load_only_finished",
]
STATES = [
    "queued",
    "loading",
    "loading",
    "loaded",
    "loaded",
    "errored",
    "cleared",
    "Loaded",
]
JSON_VALUES = [
    None,
    "",
    "x",
    'a"b\\',
    "\u00e9\n",
    5,
    1.5,
    True,
    [1, "a"],
    {"z": 1, "a": None},
    '{"k": "v"}',
]

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
STAMP = pa.timestamp("us")
EMPLOYEE_COLUMN_TYPES = dict(
    empid=LONG,
    emp_name=TEXT,
    age=INT,
    gender=TEXT,
    emp_location=TEXT,
    emp_date=pa.date32(),
    src_dts=STAMP,
)
COUNTER_COLUMNS = [
    "progress_percent",
    "tables_loaded",
    "tables_loading",
    "tables_queued",
    "tables_errored",
]
VALUES_BY_TYPE = {
    TEXT: TEXTS,
    LONG: IDS,
    INT: [None, -(2**31), 0, 30, 2**31 - 1],
    DOUBLE: [
        None,
        0.1,
        -1e-300,
        5e-324,
        1.7976931348623157e308,
        float("inf"),
        float("nan"),
    ],
    STAMP: TIMESTAMPS,
    pa.date32(): DATES,
}
# Tables that are copied without transformation. The first column of each is a key.
COPIED_TABLES = {
    "region": dict(r_regionkey=INT, r_name=TEXT),
    "nation": dict(n_nationkey=INT, n_name=TEXT, n_regionkey=INT),
    "customer": dict(
        c_custkey=LONG,
        c_name=TEXT,
        c_nationkey=INT,
        c_acctbal=DOUBLE,
        c_mktsegment=TEXT,
    ),
    "supplier": dict(s_suppkey=LONG, s_name=TEXT, s_nationkey=INT, s_acctbal=DOUBLE),
    "part": dict(
        p_partkey=LONG,
        p_name=TEXT,
        p_brand=TEXT,
        p_type=TEXT,
        p_size=INT,
        p_retailprice=DOUBLE,
    ),
    "orders": dict(o_orderkey=LONG, o_custkey=LONG, o_orderstatus=TEXT)
    | dict(o_totalprice=DOUBLE, o_orderdate=STAMP, o_orderpriority=TEXT),
    "lineitem": dict(l_orderkey=LONG, l_partkey=LONG, l_suppkey=LONG, l_linenumber=INT)
    | dict(l_quantity=DOUBLE, l_extendedprice=DOUBLE, l_discount=DOUBLE, l_tax=DOUBLE)
    | dict(l_returnflag=TEXT, l_linestatus=TEXT, l_shipdate=STAMP),
    "events": dict(
        event_id=LONG, ts=STAMP, user_id=LONG, event_type=TEXT, value=DOUBLE, props=TEXT
    ),
    "documents": dict(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
    "pages": dict(page_id=LONG, url=TEXT, html=TEXT),
}
VALUES_BY_COLUMN = {
    "o_orderstatus": [None, "F", "F", "f", "F ", "O"],
    "text": [*TEXTS, 'a "long",\r\n line ' * 20_000],
}


def csv_field(value):
    if value is None:
        return ""
    text = str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if not text or set(text) & set(',"\r\n')
        else text
    )


class _EdgeCaseTableBuilder:
    def __init__(self, folder, seed):
        self._folder = folder
        self._random = random.Random(seed)
        self.pick = self._random.choice

    def chance(self, probability):
        return self._random.random() < probability

    def some(self, values, max_count):
        return self._random.sample(values, self._random.randint(0, max_count))

    def key(self, n_keys):
        """Return one of `n_keys` keys, skewed so that key 0 gets over a third of the rows."""
        return 0 if self.chance(0.35) else self._random.randrange(n_keys)

    def moment(self):
        """Return a timestamp from a small set, so that ties are common."""
        base_time = self.pick(
            [datetime(2024, 3, 10, 1, 30), datetime(2024, 4, 1), datetime(2024, 5, 1)]
        )
        return base_time + timedelta(
            minutes=20 * self._random.randrange(6),
            microseconds=self.pick([0, 0, 999_999]),
        )

    def document(self, content):
        """Serialize `content` to JSON, occasionally returning a null or malformed document instead."""
        text = json.dumps(
            content, indent=self.pick([None, 2]), ensure_ascii=self.chance(0.5)
        )
        malformed = [
            None,
            "",
            "null",
            f"[{text}]",
            text[:-1],
            f"{text} x",
            f"{text}}}",
            text.replace('"', "'"),
        ]
        return self.pick(malformed) if self.chance(0.15) else text

    def write(self, name, columns, rows, n_key_columns=0, repeats=True):
        """Write rows to Parquet, deduplicating on the leading key columns. `repeats` then adds exact duplicates."""
        rows = (
            list({row[:n_key_columns]: row for row in rows}.values())
            if n_key_columns
            else list(rows)
        )
        if repeats:
            rows += [row for row in rows if self.chance(0.2)] + [rows[0]] * 40
        self._random.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
        )
        pyarrow.parquet.write_table(table, self._folder / f"{name}.parquet")

    def copied_tables(self):
        for name, columns in COPIED_TABLES.items():
            choices = [
                VALUES_BY_COLUMN.get(column, VALUES_BY_TYPE[dtype])
                for column, dtype in columns.items()
            ]
            self.write(
                name,
                columns,
                [(key, *map(self.pick, choices[1:])) for key in range(120)],
                repeats=False,
            )

    def employees(self):
        def make_employee():
            return tuple(
                self.pick(VALUES_BY_TYPE[dtype])
                for dtype in EMPLOYEE_COLUMN_TYPES.values()
            )

        initial_rows = [make_employee() for _ in range(300)] + [(None,) * 7] * 2
        inserted_rows = [
            (*make_employee()[:6], self.pick([*TIMESTAMPS, datetime(2024, 6, 9)]))
            for _ in range(80)
        ]
        next_rows = (
            [row for row in initial_rows if row[0] != 15 and self.chance(0.8)]
            + inserted_rows
            + [(12345, *initial_rows[0][1:])]
        )
        self.write("raw_src", EMPLOYEE_COLUMN_TYPES, initial_rows)
        self.write(
            "raw_src_next",
            EMPLOYEE_COLUMN_TYPES | {"dept_code": TEXT},
            [(*row, self.pick(TEXTS)) for row in next_rows],
        )
        self.landed_files(initial_rows)

    def as_text(self, column, value, corruption_rate):
        edge_cases = {
            "empid": NUMBER_TEXTS,
            "age": NUMBER_TEXTS,
            "emp_date": DATE_TEXTS,
            "src_dts": TIMESTAMP_TEXTS,
        }
        if self.chance(corruption_rate):
            return self.pick(
                edge_cases.get(
                    column, ["x" * 10, "x" * 10 + " ", "\U0001f600" * 50, "x" * 51]
                )
            )
        return None if value is None else str(value)

    def staged_rows(self):
        def make_fields():
            return [
                self.as_text(name, self.pick(VALUES_BY_TYPE[dtype]), 0.08)
                for name, dtype in EMPLOYEE_COLUMN_TYPES.items()
            ]

        rows = [(self.key(150), row_no, *make_fields()) for row_no in range(600)]
        self.write(
            "staged_rows",
            dict(batch_id=LONG, row_no=INT)
            | dict.fromkeys(EMPLOYEE_COLUMN_TYPES, TEXT),
            rows,
            2,
        )

    def landed_file(self, employees):
        header = list(EMPLOYEE_COLUMN_TYPES)
        if self.chance(0.4):
            header = self._random.sample(
                [*header, "dept_code", "extra, odd"], self.pick([1, 6, 9])
            )
        lines = [[name.upper() if self.chance(0.2) else name for name in header]]
        for employee in employees:
            values = dict(zip(EMPLOYEE_COLUMN_TYPES, employee))
            fields = [
                self.as_text(name, values.get(name, self.pick(TEXTS)), 0.04)
                for name in header
            ]
            lines.append(
                self.pick([fields[1:], [*fields, None], []])
                if self.chance(0.05)
                else fields
            )
        text = "".join(",".join(map(csv_field, line)) + "\n" for line in lines)
        return (
            self.pick([text[:-1], f'{text}"open\n', text[: len(text) // 2]])
            if self.chance(0.1)
            else text
        )

    def landed_files(self, employees):
        texts = [
            self.landed_file(employees[start : start + 6])
            for start in range(0, len(employees), 6)
        ]
        texts += [
            "",
            "empid,age\n",
            "empid,age\n",
            "only_here\n",
            *texts[1:6],
            *[texts[7]] * 40,
        ]
        extensions = [*[".csv"] * 12, ".CSV", ".csv.tmp"]
        prefixes = [
            "landing/",
            "landing/a b/",
            "landing/\u00e9/%20/",
            "landing/_x/.",
            "x=[1]*/",
        ]
        mtimes = [
            datetime(2024, 6, day) - timedelta(microseconds=offset)
            for day in (2, 3, 4)
            for offset in (0, 1)
        ]
        rows = [
            (f"{self.pick(prefixes)}{n}{self.pick(extensions)}", self.pick(mtimes), t)
            for n, t in enumerate(texts)
        ]
        self.write(
            "landed_files",
            dict(object_key=TEXT, modified_at=STAMP, file_text=TEXT),
            rows,
            repeats=False,
        )

    def column_list(self):
        type_specs = [
            ("INTEGER", None),
            ("varchar", 50),
            ("VARCHAR", -1),
            ("DateTime", 1),
            ("BLOB", None),
            (None, None),
        ]
        return [
            (name, *self.pick(type_specs), self.pick([True, False, None]))
            for name in self.some(["a", "A", "b,c"], 3)
        ]

    def scans(self):
        column_lists = [None, [], *[self.column_list() for _ in range(6)]]
        rows = [
            (
                source_id,
                self.moment(),
                self.pick(SCHEMA_NAMES),
                self.pick(TABLE_NAMES),
                f"db_{source_id % 2}",
            )
            + (self.pick([None, 0, 10, 10**9]), self.pick(column_lists))
            for source_id in [self.key(5) for _ in range(1500)]
        ]
        rows += [
            (
                9,
                datetime(2024, 1, 1) + timedelta(n),
                "dbo",
                "a",
                "db",
                1,
                self.pick(column_lists),
            )
            for n in range(150)
        ]
        column_struct = pa.struct(
            dict(
                column_name=TEXT, data_type=TEXT, max_length=INT, is_nullable=pa.bool_()
            )
        )
        key_columns = dict(
            source_id=LONG, scanned_at=STAMP, schema_name=TEXT, table_name=TEXT
        )
        metadata_columns = dict(
            db_name=TEXT, row_estimate=LONG, table_columns=pa.list_(column_struct)
        )
        self.write("source_tables", key_columns | metadata_columns, rows, 4)

        exclusions = [None, [], [None], ["%_tmp", None], ["db_0/%", "%/a"]]
        paths = [
            f"{database}/{pattern}"
            for database in ("%", "db_1", "dbx1")
            for pattern in PATTERNS
        ] + ["%"]
        crawlers = [
            (f"crawler {n}", "catalog", path, self.pick(exclusions))
            for n, path in enumerate(paths)
        ]
        columns = dict(
            crawler_name=TEXT,
            catalog_db=TEXT,
            include_path=TEXT,
            exclusions=pa.list_(TEXT),
        )
        self.write("crawl_configs", columns, crawlers, repeats=False)

    def rule(self):
        rule = {
            "rule-type": "selection",
            "rule-id": self.pick(JSON_VALUES),
            "object-locator": {
                "schema-name": self.pick(["%", "dbo", "d%", "h r"]),
                "table-name": self.pick(PATTERNS),
            },
            "rule-action": self.pick(["include", "include", "exclude"]),
        }
        if self.chance(0.85):
            return rule
        field = self.pick(list(rule))
        without_field = {name: value for name, value in rule.items() if name != field}
        with_stringified_field = rule | {field: json.dumps(rule[field])}
        return self.pick(
            [
                rule | {field: self.pick(JSON_VALUES)},
                without_field,
                with_stringified_field,
                json.dumps(rule),
                [rule],
                None,
                3,
            ]
        )

    def tasks(self):
        def make_mapping():
            rules = [self.rule() for _ in range(self.pick([0, 1, 1, 2, 3]))]
            return self.document(
                {"rules": self.pick(JSON_VALUES) if self.chance(0.08) else rules}
            )

        common_mapping = make_mapping()
        rows = [
            (
                self.key(90),
                revision,
                self.moment(),
                self.key(7),
                self.pick([*["b0"] * 9, "B0", "b1", "b2", "b9"]),
            )
            + (
                self.pick(["small"] * 9 + ["large"]),
                common_mapping if self.chance(0.4) else make_mapping(),
            )
            for revision in range(400)
        ]
        config_columns = dict(
            source_id=LONG, target_bucket=TEXT, instance_name=TEXT, table_mappings=TEXT
        )
        self.write(
            "load_tasks",
            dict(task_id=LONG, revision=INT, saved_at=STAMP) | config_columns,
            rows,
            2,
        )

    def logs(self):
        def make_stats():
            counters = [self.pick([None, 0, 0, 0, 0, 1]) for _ in range(4)]
            return (
                None
                if self.chance(0.2)
                else (self.pick([None, -5, 0, 10, 55, 100, 130]), *counters)
            )

        run_key = dict(task_id=LONG, run_no=INT)
        table_key = dict(schema_name=TEXT, table_name=TEXT)
        polls = [
            (
                self.key(70),
                self.key(3),
                self.moment(),
                self.pick(STATUSES),
                self.pick(REASONS),
                make_stats(),
            )
            for _ in range(900)
        ]
        status_columns = dict(
            task_status=TEXT,
            stop_reason=TEXT,
            task_stats=pa.struct(dict.fromkeys(COUNTER_COLUMNS, INT)),
        )
        self.write(
            "task_polls", run_key | dict(polled_at=STAMP) | status_columns, polls, 3
        )

        events = [
            (
                event_id,
                self.key(30),
                self.key(3),
                SCHEMA_NAMES[self.key(3)],
                TABLE_NAMES[self.key(4)],
                self.moment(),
            )
            + (self.pick(STATES), self.pick([None, 0, 2**40]), self.pick(TEXTS))
            for event_id in range(1800)
        ]
        event_columns = dict(
            event_at=STAMP, table_state=TEXT, rows_loaded=LONG, error_text=TEXT
        )
        self.write(
            "table_events",
            dict(event_id=LONG) | run_key | table_key | event_columns,
            events,
            1,
        )

    def objects(self):
        def make_object_key(index):
            prefix = f"landing/{SCHEMA_NAMES[self.key(3)]}/{TABLE_NAMES[self.key(4)]}/"
            name = self.pick(["part-", "\uffff", "\U0001f600", "a\n"]) + str(index)
            invalid_keys = [
                "landing/",
                "landing",
                prefix,
                f"{prefix}deep/{name}",
                f"landing-old/{name}",
                f"Landing/a/b/{name}",
            ]
            return self.pick(invalid_keys) if self.chance(0.2) else prefix + name

        def make_nullable_key(n_keys):
            return None if self.chance(0.1) else self.key(n_keys)

        keys = [
            (f"b{index // 2600}", make_object_key(index)) for index in range(2700)
        ] + [("b2", "landing/")]
        rows = [
            (
                *key,
                self.pick([0, 1, 2**40]) * (key[0] != "b2"),
                self.moment(),
                make_nullable_key(30),
                make_nullable_key(3),
            )
            for key in keys
        ]
        columns = dict(
            bucket_name=TEXT,
            object_key=TEXT,
            size_bytes=LONG,
            modified_at=STAMP,
            task_id=LONG,
            run_no=INT,
        )
        self.write("target_objects", columns, rows, 2)

    def states(self):
        resource_types = ["database", "storage", "Storage", "a.b"]
        keys = ["instance_id", "endpoint", "bucket_name", "", 'k"']

        def make_section():
            values = {key: self.pick(JSON_VALUES) for key in self.some(keys, 5)}
            return (
                self.pick([None, 5, [values], json.dumps(values)])
                if self.chance(0.2)
                else values
            )

        def make_state():
            resources = {name: make_section() for name in self.some(resource_types, 4)}
            last_runs = [
                None,
                5,
                "soon",
                "2024-02-30T00:00:00.000000",
                *["2024-03-10T02:30:00.000001"] * 4,
            ]
            if self.chance(0.1):
                resources = self.pick([None, "", [resources], json.dumps(resources)])
            return self.document(
                {"last_run": self.pick(last_runs), "resources": resources}
            )

        def make_entries():
            return self.pick(
                [
                    None,
                    [],
                    [
                        (self.pick([*keys, None]), self.pick(TEXTS[:5]))
                        for _ in range(4)
                    ],
                ]
            )

        documents = [(deployment_id, make_state()) for deployment_id in range(120)]
        self.write(
            "run_states",
            dict(deployment_id=LONG, state_json=TEXT),
            documents,
            repeats=False,
        )
        updates = [
            (
                n,
                self.key(150),
                self.moment(),
                self.pick([*resource_types, "last_run"]),
                make_entries(),
            )
            for n in range(400)
        ]
        updates.append(
            (
                400,
                1,
                self.moment(),
                "storage",
                [(f"key {n}", "value") for n in range(200)],
            )
        )
        entry_struct = pa.struct(dict(entry_key=TEXT, entry_value=TEXT))
        columns = dict(
            update_id=LONG, deployment_id=LONG, updated_at=STAMP, resource_type=TEXT
        )
        self.write(
            "state_updates", columns | dict(entries=pa.list_(entry_struct)), updates, 1
        )


def write_edge_case_tables(folder, seed=1):
    """Write one `NAME.parquet` file per table to `folder` and return the folder path."""
    builder = _EdgeCaseTableBuilder(folder, seed)
    builder.copied_tables()
    builder.employees()
    builder.staged_rows()
    builder.scans()
    builder.tasks()
    builder.logs()
    builder.objects()
    builder.states()
    return str(folder)
