"""Small edge-case tables for tests. All data is synthetic and intentionally malformed."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.functions.latency import BUCKET_BOUNDS
from riskloom.models.saved import MODELS_PER_PASS
from riskloom.schema import CATEGORICAL_FEATURES, FEATURES, CONTINUOUS_FEATURES

NAN, INF = float("nan"), float("inf")
MISSING_VALUES = [None, NAN, INF, -INF]

# Two minutes before daylight saving time starts in the test session's time zone.
START = datetime(2025, 3, 9, 1, 58)

RECORD = dict(zip(FEATURES, [58, 0, 2, 128, 241, 0, 1, 163, 0, 0.6, 1, 0, 3]))
PATHS = [
    "/predict",
    "/predict",
    "/Predict",
    "/a -> 200 in 0.1000s",
    "/é ",
    "/e\u0301",
    "/x\u2028",
]


def write_all_tables(output_dir, like: str) -> None:
    """Write every table, using the schema of the matching table in the ``like`` directory."""
    for name, builder in TABLE_BUILDERS.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in builder(random.Random(name))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )


def _features(draw, stray=()):
    """Generate a row with constant, all-missing, borderline-numeric and zero-variance features."""
    choices = {
        "age": [draw.uniform(-5, 120)] * 20 + MISSING_VALUES,
        "sex": [0.0, -0.0, 1.0, None],
        "cp": [1.0, 2.0, 2.5, 10.0, NAN, *stray],
        "trestbps": [0.1] * 9 + [None],
        "chol": MISSING_VALUES,
        "fbs": [0.0] * 12 + [1.0],
        "restecg": [*map(float, range(10)), None],
        "thalach": [1e6 + draw.randrange(30)] * 30 + [1e6 + 900, 1e6 - 400, INF],
        "exang": [1.0],
        "oldpeak": [0.0] * 40 + [draw.uniform(-2, 6)] * 9 + [NAN],
        "slope": [*map(float, range(-1, 9)), *stray],
        "ca": [0.0, 1.0, 2.0, 3.0, None, -INF],
        "thal": [3.0, 7.0, None, *stray],
    }
    referral = draw.choice(
        [None, "", " ", "ward", "Ward", "é", "e\u0301", "\uffff", "😀", "it's"]
    )
    return [draw.choice([None, 1, 1, 1, 2, draw.randrange(60)]), referral] + [
        draw.choice(choices[name]) for name in FEATURES
    ]


def exams(draw):
    rows = [
        [*_features(draw), draw.choice([None, -1, 0, 0, 1, 2, 4])] for _ in range(120)
    ]
    rows += [rows[0]] * 60 + [[*rows[1][:-1], target] for target in (1, 2)]
    exam_ids = draw.sample(range(-50, 400), len(rows) - 2) + [-(2**63), 2**63 - 1]
    return [(exam_id, *row) for exam_id, row in zip(exam_ids, rows)]


def new_exams(draw):
    rows = [
        (exam_id, *_features(draw, stray=[0.0, -0.0, 99.0])) for exam_id in range(60)
    ]
    return [*rows, (60, *[None] * 15), (61, 1, "unseen", *[5.0] * 13)]


def exam_lines(draw):
    invalid_values = [
        "?",
        " ? ",
        "",
        " ",
        "NA",
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        "１２",
        "1e999",
        '"7"',
        "\t1",
    ]
    valid_values = [
        "1",
        "2.",
        "+3.0",
        " 4 ",
        ".5",
        "-0",
        "0",
        "6e0",
        "70E-1",
        "0" * 300 + "7",
    ]

    def make_line():
        num_fields = draw.choice([14] * 8 + [1, 5, 13, 15, 30])
        return ",".join(
            draw.choice(valid_values * 4 + invalid_values) for _ in range(num_fields)
        )

    line_template = "50,1,2,120,200,0,1,150,0,1.5,2,{},7,{}"
    fixed_lines = [
        "",
        "   ",
        "," * 13,
        "," * 14,
        ",".join([*FEATURES, "target"]),
        "#1,2",
    ]
    fixed_lines += [
        line_template.format(ca, target)
        for ca in ("?", "1", "1.0")
        for target in (1, 2)
    ]
    downloads = [
        (1, 2, [make_line() for _ in range(20)]),
        (1, 1, [make_line() for _ in range(50)]),
        (-40, 1, fixed_lines + [make_line() for _ in range(30)]),
        (900, 1, [make_line() for _ in range(5)]),
        (900, 3, ["", "," * 20]),
    ]
    return [
        (
            file_id,
            START + timedelta(minutes=2, microseconds=fetch_offset),
            line_no,
            text,
        )
        for file_id, fetch_offset, lines in downloads
        for line_no, text in enumerate(lines, start=1)
    ]


def saved_models(draw):
    def make_model(model_id):
        continuous_terms = [
            {
                "feature": name,
                "fill": 1.0,
                "mean": 50.0,
                "std": 1e6 if name == "thalach" else 40.0,
            }
            | {"weight": draw.uniform(-1, 1)}
            for name in CONTINUOUS_FEATURES
        ]
        categorical_terms = [
            {
                "feature": name,
                "fill": 1.0,
                "levels": [
                    {"code": code, "weight": draw.uniform(-1, 1)}
                    for code in draw.sample([0.0, 1.0, 2.0, 2.5, 3.0], index % 5)
                ],
            }
            for index, name in enumerate(CATEGORICAL_FEATURES)
        ]
        return model_id, START, draw.uniform(-1, 1), continuous_terms, categorical_terms

    return [
        make_model(model_id)
        for model_id in draw.sample(range(-3, 99), MODELS_PER_PASS + 1)
    ]


def model_runs(draw):
    names = ["logistic_regression", "random_forest_tuned", "grid_cell", "grid_cell"]
    names += ["Grid_Cell", "", ' odd, "name"\nin two lines ']
    return [
        (
            run_id,
            run_id // 5,
            names[run_id % len(names)],
            START + timedelta(minutes=run_id, microseconds=run_id),
            *[draw.choice([None, 2, 100]) for _ in range(4)],
            draw.choice([None, [], ["a", None, "b"]]),
        )
        for run_id in range(22)
    ]


def run_scores(draw):
    exam_ids = [row[0] for row in exams(random.Random("exams"))][:70] + [1000, 1001]
    scorers = [
        draw.random,
        lambda: draw.choice([0.0, -0.0, 0.25, 0.5, 0.75, 1.0]),
        lambda: 0.5,
        lambda: draw.choice(MISSING_VALUES),
        lambda: draw.choice([*MISSING_VALUES, draw.uniform(-3, 3)]),
        lambda: 0.9 + draw.random() * 1e-12,
    ]
    rows = []
    for run_id in [*range(18), 99]:
        targets = {6: [0], 7: [3], 12: [0] * 30 + [1]}.get(run_id, [None, 0, 1, 2])
        scorer = scorers[run_id % len(scorers)]
        for exam_id in exam_ids:
            rows.append(
                (
                    run_id,
                    exam_id,
                    draw.choice([0, 0, 1, 2, 7]),
                    draw.choice(targets),
                    scorer(),
                )
            )
    return rows + [
        (run_id, *row[1:]) for run_id in (18, 19) for row in rows[: len(exam_ids)]
    ]


def payloads() -> list[str | None]:
    """Return request bodies that exercise every validation rule."""
    valid = json.dumps(RECORD)
    values = [
        "null",
        "true",
        "false",
        '"true"',
        '"null"',
        '" 1.5 "',
        '"1d"',
        '""',
        '"\\u0031"',
    ]
    values += [
        "1e2",
        "-0.0",
        "1e999",
        '"1e999"',
        "1" + "0" * 30,
        "[1]",
        '{"a":1,"a":2}',
        '"1\\n"',
    ]
    values += [
        "NaN",
        "Infinity",
        "01",
        "1.",
        ".5",
        "+1",
        "'1'",
        '"a\tb"',
        '"\\x"',
        "TRUE",
        '"\\""',
    ]
    return [
        *[valid.replace("241", value) for value in values],
        *[valid[:-1] + f', "chol": {value}}}' for value in ("7", "null", '"bad"')],
        *['{"chol": "bad", ' + valid[1:], valid.replace('"age"', '"\\u0061ge"')],
        *[valid.replace('"sex"', key) for key in ('"Sex"', '" sex"', '"sex "', "sex")],
        valid.replace('"cp"', '"x"').replace('"ca"', '"y"').replace("58", '"old"'),
        valid.replace("163", '"fast"').replace("128", "[]"),
        json.dumps(
            dict(reversed(RECORD.items())) | {"end": None, "n": '"age": 1 }\\'},
            indent=2,
        ),
        *[
            f" \n{valid}\r\t",
            f"{valid} x",
            f"{valid}{valid}",
            f"{valid},{valid}",
            f"\ufeff{valid}",
        ],
        *[
            valid[:-1] + ",}",
            valid[:-9],
            f'{valid},{{"end":null}}]',
            f"{valid}]",
            f"{valid}//",
        ],
        f"[{valid}]",
        f' [7, null, {valid}, [{valid}], {json.dumps(valid)}, {{"age": "4"}}, {{}}]',
        *[
            f"[{valid},]",
            f"[{valid}] x",
            f'[{valid}],["end"]]',
            f"[{valid}, NaN]",
            "[]",
            "{}",
        ],
        *[
            json.dumps({"patient": RECORD}),
            json.dumps(valid),
            "null",
            "42",
            "",
            " ",
            None,
        ],
    ]


def predict_requests(draw):
    rows = [
        (
            request_id,
            START + timedelta(seconds=request_id * 7),
            draw.choice([None, 1, 2]),
            payload,
        )
        for request_id, payload in enumerate(payloads())
    ]
    return rows + rows[:5] * 10


def request_events(draw):
    latencies = [*MISSING_VALUES, 0.0, -1.0, 0.005, 0.1, 0.09, 10.0, 10.5, 0.3]
    rows = []
    for event_id in range(200):
        offset = draw.choice([15 * draw.randrange(16), draw.uniform(0, 240), -2e9])
        ts = START + timedelta(seconds=offset)
        labels = (
            draw.choice(["GET", "POST"]),
            draw.choice(PATHS),
            draw.choice([200, 200, 503]),
        )
        rows.append(
            (
                event_id,
                ts,
                ts,
                draw.choice([None, 1, 2]),
                *labels,
                draw.choice(latencies),
            )
        )
    rows += [
        (1000 + n, START, START, 1, "GET", "", 200, 0.2 if n else 12.0)
        for n in range(20)
    ]
    return rows + [rows[0]] * 100 + rows[5:9]


def service_logs(draw):
    def make_line():
        ts = (START + timedelta(seconds=draw.uniform(0, 240))).isoformat(
            " ", "milliseconds"
        )
        invalid_ts = [
            "2025-02-30 01:00:00,000",
            "2025-03-01 24:00:00,000",
            "2025-3-1 1:00:00,000",
        ]
        invalid_ts += ["2025-03-01 23:59:60,000", "0000-01-01 00:00:00,000"]
        ts = draw.choice([ts.replace(".", ",")] * 30 + invalid_ts)
        path = draw.choice([*PATHS, "/", "/a /b"])
        messages = [
            f"INFO Completed POST {path} -> {draw.choice(['200', '503', '007'])} in 0.0750s",
            f"INFO Completed GET {path} -> 200 in 12.5000s",
            f"INFO Completed get {path} -> 200 in 0.1000s",
            f"INFO Completed GET {path} -> 200 in 0.100s",
            "INFO Completed GET /x -> 200 in 0.1000s\u2028",
            f"INFO Prediction completed: {draw.randrange(3)} (confidence={draw.random():.4f})",
            f"DEBUG {ts} ERROR Request failed: GET /x",
            *[f"ERROR Request failed: POST {path}"] * 3,
        ]
        traceback_lines = [
            "",
            "  at step 3",
            "KeyError: 'x'",
            "a.b_c.Odd9",
            "Not:this",
            "two words: no",
            "９",
        ]
        return (
            f"{ts} {draw.choice(messages)}"
            if draw.random() < 0.4
            else draw.choice(traceback_lines)
        )

    rows = []
    for log_id, num_lines in ((1, 500), (2, 60), (3, 1)):
        line_numbers = sorted(draw.sample(range(1, 2 * num_lines + 1), num_lines))
        rows += [(log_id, line_no, log_id % 2, make_line()) for line_no in line_numbers]
    rows.append((4, 1, 0, "2025-03-09 02:00:00,000 ERROR Request failed: GET /long"))
    rows += [
        (4, line_no, 0, "Early: x" if line_no == 9 else " frame")
        for line_no in range(2, 40)
    ]
    rows += draw.sample(rows, 50)
    return draw.sample(rows, len(rows))


def metric_samples(draw):
    rows = []
    for instance in (1, 2):
        total = 0
        for scrape in draw.sample(range(8), 7) + list(range(8, 16)) + [21, 22]:
            scraped_at = START + timedelta(
                seconds=15 * scrape + draw.choice([0, 0, 0.000001, -1.5])
            )
            total = draw.choice([total, total + 20, total + 45, total + 7, 3])
            value = draw.choice([float(total)] * 12 + [NAN, INF])
            for method, status, le in (
                ("GET", "200", None),
                (None, None, None),
                ("GET", "1", "x"),
            ):
                series = "api_request_count_total", method, "/", status, le
                rows.append((instance, scraped_at, *series, value))
            for bucket_no, le in enumerate([*BUCKET_BOUNDS, "1", None], start=1):
                for path, max_bucket_no in (("/fast", 1), ("/mixed", 7), ("/slow", 15)):
                    if draw.random() < 0.9:
                        count = value * min(bucket_no, max_bucket_no) // max_bucket_no
                        series = (
                            "api_request_latency_seconds_bucket",
                            None,
                            path,
                            None,
                            le,
                        )
                        rows.append((instance, scraped_at, *series, count))
    return rows + draw.sample(rows, 100)


TABLE_BUILDERS = {
    builder.__name__: builder
    for builder in (
        exams,
        new_exams,
        exam_lines,
        saved_models,
        model_runs,
        run_scores,
        predict_requests,
        request_events,
        service_logs,
        metric_samples,
    )
}
