"""Small synthetic test tables with a known signal and many edge-case rows."""

import csv
import io
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa

from ludomine import catalogue
from tests.support.tables import write_table

NAN, INF = float("nan"), float("inf")
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
GAME_SCHEMA = pa.schema(
    [(name, ARROW_TYPES[dtype]) for name, dtype in catalogue.COLUMN_TYPES.items()]
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "null",
    'a "quoted", word',
    '"',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline",
    "mac\rline",
]
EDGE_CASE_TEXTS += [
    "\ttab ",
    "#hash",
    "ünï 🎲 文字",
    '\\"',
    '""',
    "nul\x00",
    "\x00",
    "\ufeffmark",
    'long, "text" ' * 2000,
]
EDGE_CASE_RATINGS = [
    None,
    "",
    " LOW ",
    "l",
    "M\xa0",
    "\tMed ",
    "mid",
    "middle",
    "below medium",
    "medium-high",
    "h",
    "7",
]
EDGE_CASE_FAMILIES = ["", " ", "Saga", "saga", "Saga ", "Zoë", "～", "🎲"]
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "NA",
    " NA",
    "#N/A",
    "None",
    " 3 ",
    "\t+3",
    "03",
    "3.",
    ".5",
    "3e0",
    "1E-2",
    "1e999",
    "1d",
]
EDGE_CASE_CELLS += [
    "1,200",
    "0x1F",
    "inf",
    "-1",
    "0.7",
    "1.9",
    "yes",
    ".",
    "e5",
    "3\n",
    "٣",
    "-0",
]


def make_games(n_games: int, seed: int = 1) -> list[dict]:
    """Generate three game clusters, rated by complexity and popularity, with dirty values in every column."""
    rng = np.random.default_rng(seed)
    games = [_make_game(rng, game_id=3 * i + 1) for i in range(n_games)]
    for game in games:
        for name, dtype in catalogue.COLUMN_TYPES.items():
            if name != "game_id" and rng.random() < 0.015:
                game[name] = (
                    _random_choice(rng, [None, NAN, INF, -INF])
                    if dtype == "double"
                    else None
                )
        for name, edge_cases in [
            ("rating", EDGE_CASE_RATINGS),
            ("description", EDGE_CASE_TEXTS),
            ("family_name", EDGE_CASE_FAMILIES),
        ]:
            if rng.random() < 0.12:
                game[name] = _random_choice(rng, edge_cases)
        for name, edge_cases in [
            ("max_players", [0, 999]),
            ("mfg_playtime", [0, 1440, 3000]),
            ("min_players", [0]),
        ]:
            if rng.random() < 0.04:
                game[name] = _random_choice(rng, edge_cases)
    outliers = [
        {"game_id": -5},
        {"game_id": 2**62},
        {"game_id": 2**62 + 1},
        {"year_published": -2600},
    ]
    outliers += [
        {"num_alternates": -1},
        {"num_owned": -3},
        {"game_weight": 0.0},
        {"game_weight": -0.0},
    ]
    for game, outlier in zip(games[1:], outliers):
        game.update(outlier)
    return games


def make_games_table(games: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(games, GAME_SCHEMA)


def write_edge_case_tables(output_dir):
    rng = np.random.default_rng(2)
    games = make_games(400)
    games += [
        {
            **games[0],
            "game_id": 5000 + n,
            "rating": _random_choice(rng, ["Low", "Low", "High"]),
        }
        for n in range(200)
    ]
    notes = [
        ("family_name", "leave out", None),
        ("rating", None, "The label."),
        ("box_colour", "drop", "Gone."),
    ]
    tables = {
        "games": make_games_table(games),
        "variable_notes": pa.table(
            dict(
                zip(
                    ["variable_name", "decision", "justification"],
                    map(list, zip(*notes)),
                )
            )
        ),
        "game_sheets": _make_sheets(rng),
        "game_csv": _make_csv_records(rng),
        "game_updates": _make_updates(rng, games),
        "game_tags": _make_tags(rng, games),
        "forecasts": _make_forecasts(rng, games),
    }
    for name, table in tables.items():
        write_table(output_dir, name, table.take(rng.permutation(table.num_rows)))
    return output_dir


def _random_choice(rng, options):
    return options[rng.integers(len(options))]


def _make_game(rng, game_id):
    cluster = int(rng.integers(3))
    popularity = rng.normal(6, 1)
    weight = round(float(np.clip(1.5 + cluster + rng.normal(0, 0.3), 1, 5)), 3)
    rating_score = weight + popularity - 6 + rng.normal(0, 0.4)
    game = dict.fromkeys(catalogue.NUMERIC_COLUMNS, 0) | {
        "game_id": game_id,
        "game_name": f"Game {game_id}",
        "description": "plain",
        "good_players": "[2, 3]",
        "image_path": str(cluster % 2),
        "family_name": (
            f"Series {cluster}-{rng.integers(6)}" if rng.random() < 0.4 else None
        ),
        "year_published": int(rng.integers(1995, 2024)),
        "game_weight": weight,
        "com_weight": weight + rng.normal(0, 0.1),
        "min_players": 1 + cluster,
        "max_players": 4 + cluster,
        "com_age_rec": (
            None if rng.random() < 0.2 else 6 + 2 * weight + rng.normal(0, 0.3)
        ),
        "language_ease": float(rng.exponential(50)),
        "mfg_age_rec": 8 + 2 * cluster,
        "crowdfunded": int(rng.random() < 0.2),
        "num_expansions": int(rng.poisson(0.1)),
        "rank_strategy": int(rng.integers(1, 99)) if cluster == 0 else 999999,
        "rank_postal": None,
        f"cat_{catalogue.CATEGORIES[cluster]}": 1,
        "rating": (
            "Low" if rating_score < 1.8 else "Medium" if rating_score < 3.2 else "High"
        ),
    }
    game |= dict.fromkeys(
        ("mfg_playtime", "com_min_playtime", "com_max_playtime"), 15 * int(2 * weight)
    )
    count_columns = (
        "num_owned",
        "num_user_ratings",
        "num_wish",
        "num_comments",
        "num_want",
        "num_weight_votes",
    )
    return game | {
        name: int(np.exp(popularity - i / 2 + rng.normal(0, 0.2)))
        for i, name in enumerate(count_columns)
    }


def _make_cells(rng, game, corruption_rate):
    clean_columns = {
        "crowdfunded",
        "cat_family",
        "rank_postal",
        "min_players",
        "num_comments",
    }
    cells = {
        name: None if value is None else str(value) for name, value in game.items()
    }
    return cells | {
        name: _random_choice(rng, EDGE_CASE_CELLS)
        for name in cells
        if name not in clean_columns and rng.random() < corruption_rate
    }


def _make_sheets(rng):
    rows = [
        {"row_id": row_id, **_make_cells(rng, game, 0.2)}
        for row_id, game in enumerate(make_games(120, seed=3))
    ]
    schema = pa.schema(
        [
            ("row_id", pa.int64()),
            *((name, pa.string()) for name in catalogue.COLUMN_TYPES),
        ]
    )
    return pa.Table.from_pylist([row | {"best_players": "NA"} for row in rows], schema)


def _make_csv_records(rng):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    names = list(catalogue.COLUMN_TYPES)
    # Deliberately corrupted records.
    malformed = [
        None,
        "",
        " ",
        ",",
        '1,"open',
        '1,"shut"x,2',
        '1,in"side',
        '"NA",""',
        '7,"a""b",',
        "," * 60,
        ' "x,y"',
    ]
    files = {
        1: (to_csv_line(names), names),
        2: (to_csv_line(f" {name.upper()} " for name in names[::-1]), names[::-1]),
        3: (
            'Game_Id,GAME_ID,"game_weight",game_weight,rating_class,RatingClass,Cat:War,RANK:all',
            names[:8],
        ),
        4: ("game_id,Rating,extra", ["game_id", "rating", "description"]),
        5: ('game_id,"broken', names[:2]),
        6: ("", names[:2]),
        7: ("game_id,num_owned", ["game_id", "num_owned"]),
    }
    records = [
        (8, 0, "game_id,rating"),
        (9, 1, "1,2"),
        (10, 0, "whole,gappy"),
        (10, 1, "1,2"),
        (10, 2, " +2"),
    ]
    for file_id, (header, source_columns) in files.items():
        games = [
            _make_cells(rng, game, 0.05)
            for game in make_games(150 if file_id == 1 else 15, seed=file_id)
        ]
        texts = [
            header,
            *(to_csv_line(game[name] for name in source_columns) for game in games),
            *malformed,
        ]
        records += [
            (file_id, record_no, text)
            for record_no, text in enumerate([*texts, texts[1]])
        ]
    return pa.table(
        dict(zip(["file_id", "record_no", "record_text"], map(list, zip(*records))))
    )


def _make_updates(rng, games):
    updates = []
    for update_id, game in enumerate(make_games(240, seed=4)):
        received = datetime(2022, 1, 1, tzinfo=UTC) + timedelta(
            hours=int(rng.integers(120))
        )
        sent = _random_choice(
            rng,
            [
                None,
                received,
                received,
                received.replace(hour=0),
                received - timedelta(days=9),
            ],
        )
        game_id = _random_choice(
            rng,
            [
                games[9]["game_id"],
                _random_choice(rng, games)["game_id"],
                9000 + update_id % 30,
            ],
        )
        overrides = _random_choice(
            rng, [{}, {}, {}, {"num_wish": -4}, {"crowdfunded": 2}, {"cat_social": -1}]
        )
        updates.append(
            {
                "update_id": update_id,
                "sent_at": sent,
                "received_at": received,
                **game,
                **overrides,
            }
        )
        updates[-1]["game_id"] = game_id
    timestamp_fields = [
        (name, pa.timestamp("us", "UTC")) for name in ("sent_at", "received_at")
    ]
    return pa.Table.from_pylist(
        updates + updates[::5],
        pa.schema([("update_id", pa.int64()), *timestamp_fields, *GAME_SCHEMA]),
    )


def _make_tags(rng, games):
    rows = [(None, "theme=lost"), (77777, None), (77777, "")] + [
        (88888, f"many={n:04}") for n in range(1000)
    ]
    for game in games:
        common_tags = [
            "part=cards",
            "Part=cards",
            "theme=war & peace",
            "theme=～",
            "theme=🎲",
            f"feel={game['rating']}",
        ]
        tags = [tag for tag in common_tags if rng.random() < 0.45] + [
            f"rare={rng.integers(500)}"
        ]
        rows += [(game["game_id"], tag) for tag in tags] if rng.random() < 0.9 else []
    return pa.table(
        dict(zip(["game_id", "tag_text"], map(list, zip(*rows, *rows[::7]))))
    )


def _make_forecasts(rng, games):
    rows = []
    for _ in range(900):
        forecaster = _random_choice(rng, ["busy", "busy", "Busy", "flat", "mute", None])
        class_probs = {"flat": [0.3] * 3, "mute": [None] * 3}.get(
            forecaster, rng.dirichlet([1] * 3).round(1).tolist()
        )
        rows.append(
            {
                "game_id": _random_choice(
                    rng,
                    [games[0]["game_id"], _random_choice(rng, games)["game_id"]] * 9
                    + [None, 123456],
                ),
                "forecaster": forecaster,
                "forecast_class": _random_choice(
                    rng, ["low", "medium", "high"] * 3 + ["High", "unsure", None]
                ),
                "p_low": _random_choice(rng, [class_probs[0]] * 20 + [NAN, INF]),
                "p_medium": class_probs[1],
                "p_high": class_probs[2],
                "forecast_owned": _random_choice(
                    rng, [float(rng.integers(-50, 2000))] * 9 + [None, NAN, -INF]
                ),
                "forecast_weight": None if forecaster == "mute" else rng.uniform(1, 5),
            }
        )
    singleton_row = {
        "game_id": 5000,
        "forecaster": "lone",
        "forecast_class": "unsure",
        "forecast_weight": 2.0,
    }
    return pa.Table.from_pylist(
        [
            *rows,
            *rows[:30],
            singleton_row | dict.fromkeys(("p_low", "p_medium", "p_high"), 0.5),
        ]
    )
