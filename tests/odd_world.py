"""Generate a small synthetic league covering the edge cases that the tables allow.

IDs span the full 64-bit range, values fall exactly on thresholds, rows are duplicated, missing or
late, and every nullable column has frequent nulls. All malformed text is synthetic test data.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from pitchframe.ml.network import unpack_layers
from pitchframe.operators.dataset import FEATURE_RANGES
from pitchframe.operators.rules import SETTINGS
from pitchframe.schemas import FEATURES, LABELS, METRICS, OUTPUTS
from tests.building import (
    ACTION_BY_OUTCOME,
    after_kick_off,
    build_arrow_table,
    make_untrained_predictor,
)

PLAYERS = {player: "AB"[player % 2] for player in range(-1, 7)}
MATCHES = (-1, 0, 1, 2, 3, 4, 2**62)
UNPLAYED_MATCH = 77

_ID_STEPS = (1,) * 24 + (2, 4095, 4096, 70_000, 2**30, 2**41)
_FRAME_MILLIS = (
    1,
    200,
    200,
    283,
    283,
    425,
    425,
    849,
    850,
    2000,
    2001,
    3000,
    5000,
    5001,
    400_000,
)
_ARRIVAL_DELAYS = (-4000, 0, 0, 0, 0, 0, 1, 1, 90, 599.999, 600, 600.001, 100_000)
_X_VALUES = (
    None,
    -40.0,
    55.0,
    154.0,
    470.0,
    480.0,
    481.0,
    500.0,
    500.0,
    530.0,
    593.0,
    655.0,
    1045.0,
)
_Y_VALUES = (None, 69.0, 70.0, 182.0, 300.0, 300.0, 300.0, 340.0, 380.0, 424.0, 630.0)
_STAMINA_VALUES = (None, None, -1.0, 0.0, 12.5, 23.99, 24.0, 55.5, 80.25, 100.0, 255.0)
_PROBABILITY_VALUES = (None, 0.0, 0.005, 0.125, 0.285, 0.3, 0.5, 0.575, 0.625, 0.9, 1.0)
_RAW_USER_INPUTS = (
    *(None, "", " ", "\xa0", "3", "+3", "003", " 5\t", "　2 ", "7\n", "0", "-0", "-1"),
    *("3.0", "1e1", "two", "4 4", "+", "--2", "７", "1_0", "2147483647", "2147483648"),
    *("0" * 3000 + "6", "9" * 40),
)
_EDGE_CASE_CSV_FIELDS = (
    "",
    " 1 ",
    "1\r",
    "-0",
    "-1",
    "01",
    "1.",
    ".5",
    "1e0",
    "+1",
    "NaN",
    "１",
    "9" * 400,
)


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.12 else value


def _generate_frames(rng: Random, match_id: int) -> Iterator[dict]:
    frame_id = rng.choice((-(2**45), -5, 4090))
    elapsed_ms = 0
    start_s = rng.randrange(3000)
    for _ in range(260 if match_id == 1 else rng.randrange(1, 50)):
        elapsed_s = elapsed_ms / 1000
        ts = after_kick_off(start_s + elapsed_s)
        yield dict(match_id=match_id, frame_id=frame_id, elapsed_s=elapsed_s, ts=ts)
        frame_id += rng.choice(_ID_STEPS)
        elapsed_ms += rng.choice(_FRAME_MILLIS)


def _generate_tracking(rng: Random, frames: list[dict]) -> Iterator[dict]:
    carriers = []
    for frame in frames:
        if rng.random() < 0.3:
            carriers = rng.sample(list(PLAYERS), rng.choice((0, 1, 1, 1, 2)))
        teams = rng.choice(("AB",) * 12 + ("A", "B", ""))
        for player_id, team in PLAYERS.items():
            if team in teams and frame["match_id"] != 4 and rng.random() < 0.92:
                yield frame | {
                    "player_id": player_id,
                    "team": team,
                    "x": rng.choice(_X_VALUES),
                    "y": rng.choice(_Y_VALUES),
                    "stamina": None if player_id == 6 else rng.choice(_STAMINA_VALUES),
                    "has_ball": player_id in carriers,
                }


def _generate_events(rng: Random, frames: list[dict]) -> Iterator[dict]:
    seq, team = -(2**31) - 9, "A"
    for frame in frames:
        for _ in range(rng.choice((0, 1, 1, 2)) if frame["match_id"] != 3 else 0):
            seq += rng.choice(_ID_STEPS)
            team = (
                rng.choice("AB") if rng.random() < 0.4 and frame["match_id"] else team
            )
            outcome = rng.choice(
                (*ACTION_BY_OUTCOME, "completed", "completed", "completed")
            )
            yield frame | {
                "seq": seq,
                "team": team,
                "player_id": _maybe_null(rng, rng.choice(list(PLAYERS))),
                "action_type": ACTION_BY_OUTCOME[outcome],
                "outcome": _maybe_null(rng, outcome),
                "receiver_id": _maybe_null(rng, rng.choice(list(PLAYERS))),
                "end_y": rng.choice((None, 282.0, 281.5, 340.0, 398.0, 399.0)),
            }


def _generate_predictions(rng: Random, frames: list[dict]) -> Iterator[dict]:
    for frame in frames:
        if frame["match_id"] != 2 and rng.random() < 0.5:
            caption = rng.choice((None, "", " Shoot ", "Décalé" * 200))
            yield frame | {
                name: rng.choice(_PROBABILITY_VALUES) for name in OUTPUTS
            } | {"caption": caption}


def _generate_situations(rng: Random) -> Iterator[dict]:
    for index in range(400):
        row = {name: rng.randint(*bounds) for name, bounds in FEATURE_RANGES.items()}
        row["pass_success"] = rng.randrange(2)
        row["goal_probability"] = rng.choice((0.02, 0.1 + 0.2, 0.579999, 0.58))
        row["fatigue_risk"] = rng.choice((1e-7, 0.4, 0.739999, 0.74))
        if index % 7 == 0:
            row[rng.choice(list(row))] = None
        yield {"situation_id": 3 * index - 50, **(row if index != 2 else {})}


def _generate_learnable_situations(rng: Random, num_rows: int) -> Iterator[dict]:
    for index in range(num_rows):
        stamina, distance, defenders, accuracy, minute = features = [
            rng.randint(*bounds) for bounds in FEATURE_RANGES.values()
        ]
        score = (
            0.36 * stamina
            + 0.56 * accuracy
            - 8.7 * defenders
            - 0.23 * distance
            - 0.055 * minute
            + rng.gauss(0, 1.5)
        )
        logit = (
            2.5
            + 0.015 * stamina
            + 0.011 * accuracy
            - 0.11 * distance
            - 0.48 * defenders
            - 0.004 * minute
        )
        goal_probability = min(0.96, max(0.02, 1 / (1 + math.exp(-logit))))
        fatigue_risk = min(
            0.98,
            max(
                0.02,
                1 - stamina / 100 + minute / 132 + 0.04 * defenders + distance / 500,
            ),
        )
        row = dict(
            zip(
                (*FEATURES, *LABELS),
                (*features, int(score >= 35), goal_probability, fatigue_risk),
            )
        )
        if index % 20 == 0:
            row[rng.choice(list(row))] = None
        yield {"situation_id": index**3 - 500, **row}


def _generate_requests(rng: Random) -> Iterator[dict]:
    for request_id in range(200):
        row = {name: rng.uniform(*bounds) for name, bounds in FEATURE_RANGES.items()}
        if request_id % 4 == 0:
            edge_values = (None, math.nan, math.inf, -math.inf, -500.0, 9000.0)
            row[rng.choice(FEATURES)] = rng.choice(edge_values)
        elapsed_s = rng.randrange(200_000)
        yield dict(
            row,
            request_id=request_id,
            match_id=_maybe_null(rng, 1),
            elapsed_s=elapsed_s,
        )


def _generate_csv_lines(rng: Random) -> Iterator[dict]:
    header = ",".join((*FEATURES, *LABELS))
    headers = (header, f" {header}\r", header.upper())
    edge_case_lines = (None, "", " \t\r", ",", *headers, "1;2;3", "x" * 7000)
    for line_no in range(1, 200):
        fields = ["100", "55", "0", "0", "90", "1", "1.000", "0.25"]
        if line_no % 3:
            fields[rng.randrange(8)] = rng.choice(
                (*_EDGE_CASE_CSV_FIELDS, "1.5", "0.5", "101")
            )
        text = rng.choice(edge_case_lines) if line_no % 4 == 0 else ",".join(fields)
        yield {"file_id": line_no % 3, "line_no": line_no // 3 + 1, "line_text": text}


def _generate_runs(rng: Random) -> Iterator[dict]:
    ratios = (
        0,
        1,
        0.0005,
        0.00005,
        0.0285,
        0.02675,
        0.0625,
        0.9625,
        0.96125,
        0.971875,
        1e-9,
    )
    for run_id in range(120):
        metrics = {
            name.removeprefix("total_"): rng.choice(
                (0.0, 800.0, 25e6, 1e16, 7) if data_type == "bigint" else ratios
            )
            for name, data_type in METRICS.items()
        }
        if run_id % 3 == 0:
            key = rng.choice(("rows", "test_mae", "pass_accuracy", "test_rows"))
            metrics[key] = rng.choice((None, "800", True, [1], {"rows": 1}, 2.5))
        text = json.dumps({"notes": {"rows": 1.0}, "ROWS": 2, **metrics}, indent=2)
        malformed = (
            None,
            "",
            "{}",
            "[]",
            "7",
            '{"a": 1}',
            text[:-1],
            text + "}",
            text + text,
        )
        losses = rng.choices(
            (None, math.nan, 0.3, 0.4, 0.4, 0.5, 0.9), k=rng.randrange(12)
        )
        yield {
            "run_id": run_id,
            "metrics_json": rng.choice(malformed) if run_id % 4 == 0 else text,
            "val_losses": _maybe_null(rng, losses),
        }


def _generate_predictors() -> Iterator[dict]:
    for model_id in (2, 11, 5):
        predictor = make_untrained_predictor(model_id)
        layers = [
            (w.tolist(), b.tolist()) for w, b in unpack_layers(predictor.parameters)
        ]
        means, scales = predictor.scaler
        yield dict(
            model_id=model_id, feature_means=means, feature_scales=scales, layers=layers
        )


def _generate_roster(rng: Random) -> Iterator[dict]:
    for player_id, team in list(PLAYERS.items())[1:]:
        yield {
            "player_id": player_id,
            "team": team,
            "shirt_number": None if player_id == 1 else rng.randrange(3),
            "role_name": rng.choice((None, "unknown", "Pivot", "pivot ", "Líbero")),
            "passing_accuracy": None if player_id == 2 else rng.uniform(40, 99),
        }


def _generate_rules() -> Iterator[dict]:
    rows = [
        (-1, 0, 0, 1, 1, -30.0),
        (0, None, 0, None, 2, None),
        (1, 9, 7, 2, 3, 9000.0),
        (2, 999_999, 1, 1, 1, 0.0),
        (3, 0, -1, 4, 4, 14.0),
        (UNPLAYED_MATCH, 1, 1, 1, 1, 60.0),
    ]
    return (
        dict(zip(("match_id", *SETTINGS, "match_seconds"), row, strict=True))
        for row in rows
    )


def _generate_answers(rng: Random) -> Iterator[dict]:
    for answer_id in rng.sample(range(1000), 300):
        yield {
            "answer_id": answer_id,
            "match_id": rng.randrange(-1, 30),
            "prompt": rng.choice(list(SETTINGS)),
            "typed_text": rng.choice(_RAW_USER_INPUTS),
            "typed_at": after_kick_off(rng.randrange(3)),
        }


def write(output_dir: Path, seed: int = 3, learnable: int = 0) -> None:
    """Write all tables to ``output_dir`` as Parquet.

    If ``learnable`` is nonzero, generate that many situations with labels derived from their
    features. Otherwise, labels are random.
    """
    rng = Random(seed)
    frames = [
        frame for match_id in MATCHES for frame in _generate_frames(rng, match_id)
    ]

    def simulate_delivery(rows: Iterator[dict]) -> list[dict]:
        delayed = [row | {"delay": rng.choice(_ARRIVAL_DELAYS)} for row in rows]
        with_duplicates = (
            delayed + rng.choices(delayed, k=len(delayed) // 5) + delayed[:1] * 50
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    situations = (
        _generate_learnable_situations(rng, learnable)
        if learnable
        else _generate_situations(rng)
    )
    tables = {
        "tracking": simulate_delivery(_generate_tracking(rng, frames)),
        "match_events": simulate_delivery(_generate_events(rng, frames)),
        "prediction_log": simulate_delivery(_generate_predictions(rng, frames)),
        "scoring_requests": simulate_delivery(_generate_requests(rng)),
        "setup_answers": simulate_delivery(_generate_answers(rng)),
        "dataset_lines": simulate_delivery(_generate_csv_lines(rng)),
        "situations": situations,
        "training_runs": _generate_runs(rng),
        "predictors": _generate_predictors(),
        "roster": _generate_roster(rng),
        "match_rules": _generate_rules(),
        "orders": (
            {"o_orderkey": key} for key in (-(2**63), *range(-9, 90), 2**63 - 1)
        ),
    }
    for name, rows in tables.items():
        pq.write_table(build_arrow_table(name, rows), output_dir / f"{name}.parquet")
