"""Generate edge-case exports within the table schemas. All data is synthetic, including the malformed bodies.

Values are drawn from small pools, so ties, adjacent intervals and exact threshold values are common. Each key
type has one hot key, every non-key column contains nulls, and timestamps span a daylight saving time transition.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from runlake.entities import ENTITIES, OPERATIONS, PIPELINE_RUNS, TASK_RUNS, FieldKind
from runlake.plans.defaults import RUN_ID
from tests.support.build import page, reply, write_exports

_ROW_COUNTS = {PIPELINE_RUNS: 260, TASK_RUNS: 420, OPERATIONS: 420}
_BASE_TIMESTAMPS = [
    datetime(2025, 1, 31, 22),
    datetime(2025, 2, 21, 22),
    datetime(2025, 3, 3),
    datetime(2025, 3, 9),
]
_STATUSES = (
    ["SUCCESS"] * 6 + ["FAILED"] * 4 + ["RUNNING", "QUEUED", "success", "FAILED ", ""]
)
_MESSAGES = [
    "",
    "Exit code 1",
    "EXIT  code\t27\r\n  at job.py, line 3",
    "Table 'a b' isn't 'x1",
    "\nstarts on line two",
    " İstanbul É9x node-12a 😀 ",
    "cafe\u0301",
    "café",
]
_SETTINGS_JSON = [
    '{"a":1,"b":{"c":[1,2,{"d":null}],"e":{}}}',
    '{ "b": {"e": {}, "c": [1, 2, {"d": null}]}, "a": 1 }',
    '{"a":null,"A":"é\\"","b.e":{},"b":{"e":{}}}',
    '{"a":[[],[[true,"x"]]],"":1.5}',
    "{}",
    '{"options":{"threads":null}}',
    '{"options":{"Threads":1,"threads":{"z":"1.0","a":2}}}',
    "[1,2]",
    "null",
    '"text"',
    '{"a":1',
    '{"a":1} trailing',
    "",
]
_MALFORMED_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"results":[{"id":"cut',
    '{"results":[{"id":"x"}]} <html>',
    '{"results":{"id":"x"}}',
    '{"results":null,"Error":"x"}',
    '{"error":null}',
    '{"error":{"z":1,"a":[true]}}',
    '{"error":"HTTP 503","error_code":"API_ERROR","task_runs":[]}',
]
_INVALID_VALUES = [
    "",
    "soon",
    True,
    {"value": 3},
    "2025-02-30",
    "2025-03-01T24:00:00",
    " 7",
    "1,204",
    "NaN",
]


def write_edge_case_exports(output_dir, seed):
    generator = _EdgeCaseGenerator(random.Random(seed))
    tables = {
        e.name: [generator.row(e, index) for index in range(_ROW_COUNTS[e])]
        for e in ENTITIES
    }
    imports = [
        generator.row(PIPELINE_RUNS, generator.random.randrange(245, 300))
        for _ in range(40)
    ]
    pages = [generator.page(response_id) for response_id in range(170)]
    return write_exports(
        output_dir,
        **tables,
        run_imports=[*imports, *imports[:9], imports[0] | {"id": None}, {}, {}],
        api_pages=[*pages, *pages[:25], *[pages[30]] * 40],
        service_replies=[generator.reply(reply_id) for reply_id in range(120)],
    )


def _make_row_id(entity, index):
    return (
        RUN_ID if entity is PIPELINE_RUNS and index == 0 else str(index * 7919 % 1009)
    )


class _EdgeCaseGenerator:
    def __init__(self, rng):
        self.random = rng

    def hot(self, size):
        """Return a random integer below ``size``, skewed so that more than a third of the draws are 0."""
        return 0 if self.random.random() < 0.35 else self.random.randrange(size)

    def time(self):
        minutes = 15 * self.random.randrange(16)
        microseconds = self.random.choice([0, 0, 0, 1, 999_999])
        return self.random.choice(_BASE_TIMESTAMPS) + timedelta(
            minutes=minutes, microseconds=microseconds
        )

    def row(self, entity, index):
        base_time = self.time()
        row = {
            field.column: self.value(field, index, base_time) for field in entity.fields
        } | {"loaded_at": base_time}
        sparse_row = {
            column: value
            for column, value in row.items()
            if self.random.random() > 0.06
        }
        return sparse_row | {"id": _make_row_id(entity, index)}

    def value(self, field, index, base_time):
        choice, column = self.random.choice, field.column
        if field.kind is FieldKind.TIMESTAMP:
            return base_time + timedelta(
                minutes=choice(
                    [-15, 0, 15, 30, 30, 45] if "completed" in column else [0, 0, 15]
                )
            )
        if field.kind is FieldKind.NUMBER:
            return Decimal(choice([-1, 0, 1, 1, 2, 10, 10, 10, 50, 51, 10**25 + 1]))
        if field.kind is FieldKind.FLOAT:
            return choice(
                [
                    0.0,
                    -0.0,
                    -1.0,
                    899.0,
                    901.5,
                    1800.0,
                    2.25,
                    float("nan"),
                    float("inf"),
                ]
            )
        if column == "dependencies":
            return self.dependencies(index)
        if field.kind is FieldKind.JSON:
            return choice(_SETTINGS_JSON)
        if column.endswith("run_id"):
            return _make_row_id(
                PIPELINE_RUNS if column == "pipeline_run_id" else TASK_RUNS,
                self.hot(290),
            )
        if column.endswith("status"):
            return choice(_STATUSES)
        if column.endswith("message"):
            return choice(_MESSAGES)
        return ["prod", "dev", "Prod", ""][self.hot(4)]

    def dependencies(self, index):
        if self.random.random() < 0.1:
            return self.random.choice(
                [
                    "null",
                    '{"upstream":["0"]}',
                    '["0"',
                    '[["0"],0,null]',
                    '"0"',
                    '["0"]]',
                ]
            )
        offsets = self.random.choices(
            [1, 2, 5, 40, index, 0, -1, -3], [9, 9, 9, 4, 12, 0.3, 1, 1], k=self.hot(4)
        )
        return json.dumps(
            [_make_row_id(OPERATIONS, index - offset) for offset in offsets]
        )

    def record(self, entity):
        if self.random.random() < 0.01:
            return self.random.choice(
                [None, "text", 5, [{"id": "x"}], {}, {"id": None}, {"ID": "x"}]
            )
        row = self.row(entity, self.hot(30) * 17)
        record = {
            f.key: self.sent(row[f.column], f.kind)
            for f in entity.fields
            if f.column in row
        }
        if record["id"].isdigit() and self.random.random() < 0.2:
            record["id"] = int(record["id"])
        extra_fields = [
            {},
            {},
            {"labels": ["x"]},
            {"Status": "X"},
            {"message": None},
            {"message": {"z": 1, "a": 2}},
        ]
        return (
            record
            | self.random.choice(extra_fields)
            | ({} if entity is OPERATIONS else {"insertedAt": "soon"})
        )

    def sent(self, value, kind):
        choice = self.random.choice
        if kind.can_be_bad and self.random.random() < 0.006:
            return choice(_INVALID_VALUES)
        if kind is FieldKind.TIMESTAMP:
            return choice(
                [
                    value.isoformat(choice("T ")) + choice(["", "Z", "-05:30"]),
                    value.date().isoformat(),
                ]
            )
        if kind is FieldKind.NUMBER:
            return choice([int(value), str(value), 2.5, "-2.5", "1e2"])
        if kind is FieldKind.FLOAT:
            return choice([1.5, "2.25", 17, -1])
        return (
            choice([None, [], {"z": [1, "é"], "a": {}}, json.loads(_SETTINGS_JSON[0])])
            if kind is FieldKind.JSON
            else value
        )

    def request(self):
        entity = self.random.choice(ENTITIES)
        payload = {
            "results": [self.record(entity) for _ in range(self.random.randrange(7))]
        }
        if self.random.random() < 0.05:
            payload["error"] = "partial"
        body = (
            self.random.choice(_MALFORMED_BODIES)
            if self.random.random() < 0.2
            else json.dumps(payload)
        )
        entity_name = "alerts" if self.random.random() < 0.04 else entity.name
        return {"account_id": f"acc-{self.hot(4)}", "entity": entity_name}, body

    def page(self, response_id):
        request, body = self.request()
        page_number = self.random.choice([-1, 0, 1, 1, 2, 3, 4, 9])
        return page(
            response_id,
            **request,
            refresh_id=self.hot(14),
            page=page_number,
            fetched_at=self.time(),
            body=body,
        )

    def reply(self, reply_id):
        request, body = self.request()
        pagination = {
            "page": self.random.choice([1, 1, 2, 2, 3]),
            "per_page": self.random.choice([100, 100, 50]),
        }
        status_code = self.random.choice([200] * 12 + [None, 302, 399, 400, 599, 600])
        return reply(
            reply_id,
            **request,
            **pagination,
            status_code=status_code,
            reason=None,
            payload=body,
        )
