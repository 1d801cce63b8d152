"""Small edge-case tables: nulls at every nesting level, duplicates, skewed keys and malformed JSON.

All content, including the deliberately corrupted text, is synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from entrymill import schemas
from tests.helpers import make_arrow_table

TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "null",
        "NaN",
        "\\N",
        "007",
        "#comment",
        "é",
        "é",
        "薄膜😀",
    ),
    *('say "hi"', '"', '""', "a,b", "back\\slash\\", '\\"', "it's", "tab\t", " ", "﻿x"),
    *("line\nbreak", "crlf\r\nbreak", "\r", "\n]", "\n {},", "{}", "[1]"),
]
TYPES = [
    *("ELNSample", "ELNSample", "Measurement", "Simulation", "Simulation", "Synthesis"),
    *("elnsample", "ELNSample ", "../a/b", "", None),
]
USERS = ["u3", "u3", "u30", "U3", "u4", "u5", "", None]
TAGS = [
    "reviewed",
    "reviewed",
    "draft",
    " draft",
    "retracted",
    "a|b",
    'x"\r\n',
    "",
    None,
]
NUMBERS = [
    None,
    0.0,
    1.0,
    2.9999999999999996,
    3.0,
    -1.2345678901234567e-19,
    500.0,
    1e22,
    5e-324,
]
TIMES = [
    *(
        None,
        datetime(2023, 3, 12, 2, 30),
        datetime(2024, 1, 1),
        datetime(2024, 1, 1, 0, 0, 0, 1),
    ),
    *(
        datetime(2024, 11, 3, 1, 30, 0, 120000),
        datetime(2025, 1, 1),
        datetime(2025, 7, 1),
    ),
]

INVALID_JSON_OBJECTS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"published": true}]',
        "timed out",
        '{"a": 1',
    ),
    *(
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {"a": 2}',
        '{"a": 1}, {"a": 2}]',
        '{"a": 1}]',
    ),
    *(
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        "{a: 1}",
        '{"a": "\t"}',
        "﻿{}",
    ),
]
INVALID_JSON_ARRAYS = [
    None,
    "",
    "{}",
    "null",
    "[{}, {",
    "[{}] x",
    "[{}],[{}]",
    "[{}]]",
    "[1,]",
    "[NaN]",
]

QUERIES = [
    *(
        "{}",
        " '{}'\n",
        ' "{}"　',
        "\"'{}'\"",
        "' {} '",
        "",
        "[]",
        "{} {}",
        "{},{}",
        None,
    ),
    *(
        "{'entry_type': 'ELNSample'}",
        '{"entry_type": "ELNSample "}',
        '{"entry_type": ""}',
    ),
    *(
        '{"entry_type": null}',
        '{"entry_type": 1}',
        '{"entry_type": {"any": ["Simulation"]}}',
    ),
    *(
        '{"entry_type": 1, "entry_type": "Simulation"}',
        '{"entry_type": "x", "entry_type": true}',
    ),
    *(
        '{"entry\\u005ftype": "Simul\\u0061tion"}',
        '{"Entry_type": "Simulation"}',
        '{"a": NaN}',
    ),
    *(
        '{"upload_id": "big", "results.method.method_name": "DFT"}',
        '{"upload_id": "nowhere"}',
    ),
    *(
        '{"results.material.formula": "O2Si"}',
        '{"tags": "it\'s"}',
        "{'published': True}",
    ),
    *(
        '{"a": {"b": 1, "b": 2}}',
        '{"entry_type": "Simulation", "tags": "draft"}',
        '{"a": [1,]}',
    ),
]
SAVED_QUERIES = [
    *(
        "{}",
        "{'entry_type': 'ELNSample'}",
        '{"entry_type": "Notebook"}',
        '{"tags": {"any": []}}',
    ),
    '{"not": {"or": [{"tags": {"all": ["draft", "reviewed"]}}, {"results_version": 1.0}]}}',
    '{"data.steps": {"duration": {"gt": 1}, "inputs": {"substance": "O", "grams": {"lt": 3}}}}',
    '{"data.steps.inputs.substance": {"none": ["O"]}, "created_at": {"gte": "2024-01-01"}}',
    '{"results.properties.spectrum": {"gte": 1, "lt": 3}}',
    *(
        '{"colour": "red"}',
        '{"published": "yes"}',
        '{"results": {"method": {}}}',
        '{"tags"',
    ),
]


def write(folder, n_entries=3300):
    """Write each table as a folder of multiple Parquet files, with rows in random order."""
    generator = _TableGenerator(n_entries)
    for name, (schema, rows) in generator.tables().items():
        generator.random.shuffle(rows)
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            path = folder / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(make_arrow_table(schema, rows[part::3]), path)


class _TableGenerator:
    def __init__(self, n_entries):
        self.random = random.Random(5)
        self.pick = self.random.choice
        prefixes = ["same-long-prefix-"] * 4 + [
            "A",
            "M",
            "y",
            "z",
            "_",
            "ü",
            "～",
            "😀",
        ]
        self.ids = ["M", "y", *(f"{self.pick(prefixes)}{n}" for n in range(n_entries))]

    def tables(self):
        return {
            "entries": (schemas.ENTRY_SCHEMA, self.entries()),
            "entry_changes": (
                schemas.ENTRY_CHANGE_SCHEMA,
                self.repeated(self.changes()),
            ),
            "raw_entries": (schemas.RAW_ENTRY_SCHEMA, self.raw_entries()),
            "json_batches": (schemas.JSON_BATCH_SCHEMA, self.json_batches()),
            "page_results": (
                schemas.PAGE_RESULT_SCHEMA,
                self.repeated(self.page_results()),
            ),
            "export_requests": (
                schemas.EXPORT_REQUEST_SCHEMA,
                self.repeated(self.requests()),
            ),
            "uploads": (schemas.UPLOAD_SCHEMA, self.uploads()),
            "upload_files": (schemas.UPLOAD_FILE_SCHEMA, self.upload_files()),
            "saved_searches": (schemas.SAVED_SEARCH_SCHEMA, self.saved_searches()),
            "parquet_batches_a": (
                """entry_id string, page bigint, entry_type string, formula string,
                temperature bigint, lot bigint, grid array<bigint>,
                readings array<struct<quantity string, value bigint>>""",
                self.repeated([self.batch_row_a() for _ in range(80)]),
            ),
            "parquet_batches_b": (
                """entry_id string, page bigint, lot string, description string,
                readings array<struct<value double, unit string, quantity string>>,
                grid string, temperature double, entry_type string""",
                self.repeated([self.batch_row_b() for _ in range(80)]),
            ),
        }

    def maybe(self, value):
        return None if self.random.random() < 0.12 else value

    def some(self, source):
        """Return a random list, possibly null or empty, drawn from a sequence or a factory function."""
        make_element = source if callable(source) else lambda: self.pick(source)
        return self.maybe(
            [self.maybe(make_element()) for _ in range(self.random.randrange(4))]
        )

    def repeated(self, rows):
        return rows + rows[::4] + rows[:1] * 40

    def reading(self):
        quantity = self.pick(["temperature", "mass", None])
        flag = self.pick(["ok", "OK", None])
        return {
            "quantity": quantity,
            "value": self.pick(NUMBERS),
            "unit": "Å",
            "flag": flag,
        }

    def step(self):
        def make_step_input():
            return {
                "substance": self.pick(["O", *TEXTS[:16]]),
                "grams": self.pick(NUMBERS),
            }

        duration = self.pick([None, 1, 2**63 - 1])
        return {
            "activity": self.pick(TEXTS),
            "duration": duration,
            "inputs": self.some(make_step_input),
        }

    def entry(self):
        pick = self.pick
        maybe_null = self.maybe
        random_list = self.some
        material = {
            "formula": pick(["B", "O", "O2Si", "Fe", "b", "", None]),
            "elements": random_list(["O", "Si", "o"]),
            "space_group": pick([None, 1, 2**53 + 1]),
        }
        method = {
            "method_name": pick(["DFT", "dft", "XRD", None]),
            "status": pick(["failed", "finished", None]),
        }
        properties = {
            "total_energy": pick(NUMBERS),
            "band_gap": pick(NUMBERS),
            "spectrum": random_list(NUMBERS),
        }
        result_fields = {
            "material": material,
            "method": method,
            "properties": properties,
        }
        data = {
            "lab_id": None,
            "description": pick(TEXTS),
            "results": random_list(self.reading),
            "steps": random_list(self.step),
        }
        return {
            "upload_id": pick(
                ["big", "big", "a", "B", f"small{self.random.randrange(200)}"]
            ),
            "entry_type": pick(TYPES),
            "entry_name": pick(TEXTS),
            "owner_id": pick(USERS),
            "shared_with": random_list(USERS),
            "published": pick([True] * 6 + [False, None]),
            "created_at": pick(TIMES),
            "tags": random_list(TAGS),
            "entry_refs": pick([None, [], [None, "unknown"], [pick(self.ids)] * 2]),
            "results_version": pick([None, 1, 2]),
            "results": maybe_null(
                {name: maybe_null(value) for name, value in result_fields.items()}
            ),
            "data": maybe_null(data),
        }

    def entries(self):
        rows = [{"entry_id": entry_id, **self.entry()} for entry_id in self.ids]
        cycle_ids = [f"chain{n}" for n in range(9)]
        for entry_id, referenced_id in zip(cycle_ids, cycle_ids[1:] + cycle_ids[:1]):
            owner = "u3" if entry_id == cycle_ids[0] else None
            fields = {
                "owner_id": owner,
                "published": True,
                "entry_refs": [entry_id, referenced_id],
            }
            rows.append(
                {
                    "entry_id": entry_id,
                    "upload_id": "chain",
                    "entry_type": "Sparse",
                    **fields,
                }
            )
        rows[0] |= {"published": True, "entry_name": 'long, "text"\r\n' * 5000}
        return rows + [
            {"entry_id": f"full{n}", "upload_id": "full"} for n in range(200)
        ]

    def changes(self):
        rows = []
        for change_id in range(400):
            entry_id = self.pick(
                ["M", self.pick(self.ids[:90]), f"new{self.random.randrange(30)}"]
            )
            entry = self.maybe(self.entry())
            received_at = datetime(2026, 1, 1) + timedelta(
                hours=self.random.randrange(3000)
            )
            rows.append(
                (
                    change_id,
                    entry_id,
                    self.pick(TIMES[1:]),
                    received_at,
                    entry is None,
                    entry,
                )
            )
        return rows

    def json_value(self, depth):
        keys = [
            "a",
            "A",
            "a.b",
            "b",
            "rate",
            "x/y~",
            "",
            "größe (mm)",
            "ÄÖ",
            "äö",
            "q`'\"",
        ]
        kind = self.random.randrange(4 if depth else 1)
        if kind == 0:
            return self.pick([*TEXTS[:8], *NUMBERS, True, 2, -(2**63)])
        if kind == 1:
            return [self.json_value(depth - 1) for _ in range(self.random.randrange(3))]
        return {
            key: self.json_value(depth - 1)
            for key in self.random.sample(keys, kind - 1)
        }

    def document(self):
        pick = self.pick
        band_gap = pick(
            [1, 2.5, 3, 1e0, "1.5", [0, 2], ["2"], [[2]], {"value": 2}, True, None]
        )
        results = {
            "material": pick([{"formula": pick(TEXTS)}, {"formula": 5}, "text", {}]),
            "method": pick(
                [{"method_name": "DFT"}, {"method_name": [], "status": None}]
            ),
            "properties": pick(
                [{"band_gap": band_gap}, {"band_gap": band_gap}, [{"band_gap": 2}]]
            ),
        }
        data = {
            "description": pick([*TEXTS, 5.0]),
            "results": self.some(lambda: pick([self.reading(), {"flag": "ok"}, {}])),
            "thickness": pick([2, 2.0, {"value": 1}]),
            "never": None,
            "count": pick([1, 2**53 + 1]),
            "is_new": True,
            pick(["T", "t"]): 1,
            "extra": self.json_value(2),
        }
        fields = {
            "entry_id": pick([*self.ids[:20], 7, None]),
            "entry_type": pick([*TYPES, ["ELNSample"]]),
            "published": pick([True, True, True, False, "yes", "true", 1, None]),
            "tags": pick([self.some(TAGS), "reviewed", ["a", 1], [["reviewed"]], {}]),
            "results": pick([results] * 5 + [None, [], 3]),
            "data": data,
        }
        if self.random.random() < 0.1:
            fields[pick(["data.T", "data.never", "results.properties.band_gap"])] = 2
        return {key: fields[key] for key in self.random.sample(sorted(fields), 5)}

    def json_text(self, value):
        dump_options = {
            "indent": self.pick([None, 2]),
            "ensure_ascii": self.pick([True, False]),
        }
        return (
            self.pick(["", " \r\n"])
            + json.dumps(value, **dump_options)
            + self.pick(["", "\n"])
        )

    def raw_entries(self):
        nested_doc = {"rate": [{}]}
        for _ in range(60):
            nested_doc = {"in": nested_doc}
        special_keys = [
            "",
            "*",
            "`",
            "row",
            "_metadata",
            "a\r\nb",
            " c ",
            "${env:HOME}",
            "\\",
            "Entry_Id",
        ]
        special_keys_doc = {
            key: [{key: 1}] if index % 2 else index
            for index, key in enumerate(special_keys)
        }
        documents = [
            {},
            nested_doc,
            special_keys_doc,
            {"entry_id": {"of": [special_keys_doc]}},
        ]
        documents += [self.document() for _ in range(300)]
        json_strings = [
            *INVALID_JSON_OBJECTS,
            '{"data": {"count": 1E2}}',
            *map(self.json_text, documents),
        ]
        return list(zip(self.ids, [*json_strings, json.dumps({"big": "薄" * 200_000})]))

    def json_batches(self):
        def make_page_json():
            non_objects = ["{}", "a,", 5.0, [], [{"entry_id": "nested"}], False]
            elements = self.some(
                lambda: self.pick([self.document()] * 20 + non_objects)
            )
            return self.json_text(elements or [])

        rows = [(0, page, make_page_json()) for page in range(1, 130) if page != 5]
        rows += [
            (request_id, page, make_page_json())
            for request_id in range(1, 30)
            for page in (2, 3, 10)
        ]
        rows += [
            (request_id, 1, content)
            for request_id, content in enumerate(INVALID_JSON_ARRAYS, 1)
        ]
        return rows + [
            (11, 1, "[]"),
            (40, 1, " [ ] "),
            (41, 1, "[null]"),
            (999, 1, "[[]]"),
        ]

    def page_results(self):
        def make_page_result(request_id, page, is_last):
            start = self.pick(TIMES[1:]) + timedelta(seconds=page - 1)
            end = start + timedelta(microseconds=self.pick([0, 1, 2_000_000]))
            timestamps = [f"{ts.isoformat()}+00:00" for ts in (start, end)]
            timestamps[1] = self.pick([timestamps[1]] * 9 + ["soon"])
            n_exported = self.pick([0, 1, 2, 3] + [50_000] * (request_id > 20))
            total = self.pick([3, 100_000, 100_001, 900_000])
            return (
                request_id,
                page,
                n_exported,
                total,
                *timestamps,
                None if is_last else f"c{page}",
            )

        rows = [
            make_page_result(0, page, False) for page in range(1, 9000) if page != 8500
        ]
        for request_id in range(1, 150):
            n_pages, is_finished = self.random.randrange(6), self.pick([True, False])
            pages = [page for page in range(1, n_pages + 1) if self.maybe(page)]
            rows += [
                make_page_result(request_id, page, is_finished and page == n_pages)
                for page in pages
            ]
        return rows + [make_page_result(5000, 1, True)]

    def requests(self):
        pick = self.pick
        patterns = [None, [], ["results*"], [" 'a' ", '"b" ', "\"'c'\"", "", "a"], [""]]
        scopes = ["public", "visible", "shared", "user", "staging", None]

        def make_request(request_id):
            search_settings = {
                "owner": pick(scopes * 4 + ["Public"]),
                "page_size": pick([None, 1, 250] * 6 + [0, -1]),
                "query": pick(QUERIES),
                "required_include": pick(patterns * 3 + [[None], ["a", None]]),
                "required_exclude": pick(patterns * 3 + [[None]]),
            }
            output_settings = {
                "output_file_type": pick(
                    ["parquet", "csv", "json", None] * 3 + ["CSV"]
                ),
                "zip_output": pick([True, None] + [False] * (request_id > 0)),
            }
            upload_id = pick(["big"] * 8 + ["a", "b", "Big", None])
            settings = self.maybe(search_settings), self.maybe(output_settings)
            return request_id, pick(TIMES[1:]), upload_id, pick(USERS), *settings

        return [make_request(request_id) for request_id in range(900)]

    def uploads(self):
        return [
            ("big", "u3", ["u4", None], None),
            ("a", None, None, True),
            ("b", "", [], False),
        ]

    def upload_files(self):
        def make_manifest_json():
            request = {
                "user_id": self.pick(["u3", 3, None]),
                "output_settings": self.pick([{"output_file_type": "csv"}, "csv", {}]),
            }
            data = {
                "num_entries_exported": self.pick([5, 2**40, "5", 5.5, True, None]),
                "num_entries_available": self.pick([9, [9]]),
                "reached_max_entries_limit": self.pick([True, False, "true", 1]),
                "user_input": self.maybe(request),
                "error_info": self.pick([None] * 6 + ["boom", "", {}]),
            }
            return self.pick(
                [self.json_text({"data": self.maybe(data)})] * 40 + INVALID_JSON_OBJECTS
            )

        base_names = [
            "export_entries_error",
            "export_entries_2024-01-01T00-00-00+00-00",
            "notes",
        ]
        counters = [
            "",
            *(f"({n})" for n in (0, "02", 1, 2, 3, 5, 8, 9, 400, 10**25, "1)(1")),
        ]
        suffixes = [".zip", ".zip/x", ".ZIP", "", "/metadata.json", "/a/metadata.json"]
        suffixes += ["/data.csv", "/data.parquet/part-0", "/database"]
        return [
            (
                upload_id,
                path,
                len(path),
                make_manifest_json() if path.endswith(".json") else None,
            )
            for upload_id in ("big", "a", "other")
            for path in (
                base + n + suffix
                for base in base_names
                for n in counters
                for suffix in suffixes
            )
            if self.random.random() < 0.3
        ]

    def saved_searches(self):
        patterns = [[], [], ["results*", " 'tags' "], ["*"], ["data.steps.inputs"]]
        return [
            (
                *(
                    search_id,
                    "u3",
                    ["visible", "staging", "public"][search_id % 3],
                    10,
                    query,
                ),
                *(self.pick(patterns), self.pick(patterns)),
                *(self.pick(["parquet", "csv", "json"]), self.pick([True, False])),
            )
            for search_id, query in enumerate(SAVED_QUERIES)
        ]

    def batch_row_a(self):
        pick, integers = self.pick, [None, 0, -4, 10**12]
        readings = self.some(lambda: {"quantity": pick(TEXTS), "value": pick(integers)})
        leading_values = (
            pick(self.ids[:40]),
            pick([1, 1, 1, 3, 10]),
            pick(TYPES),
            pick(TEXTS),
        )
        return (
            *leading_values,
            pick(integers),
            pick(integers),
            self.some(integers),
            readings,
        )

    def batch_row_b(self):
        pick = self.pick
        readings = self.some(
            lambda: {"value": pick(NUMBERS), "unit": pick(TEXTS), "quantity": "m"}
        )
        leading_values = pick(self.ids[:40]), pick([1, 2, 11]), pick(TEXTS), pick(TEXTS)
        return *leading_values, readings, pick(TEXTS), pick(NUMBERS), pick(TYPES)
