import csv
import itertools
import math
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from ludomine import catalogue
from ludomine.errors import InvalidInputError, MissingColumnError, MissingInputError
from ludomine.functions.names import find_header
from ludomine.jobs import csv_folder
from ludomine.jobs.catalogue_merge import catalogue_merge_job
from ludomine.plans import features, ingest
from ludomine.sources.tables import read_catalogue, read_games
from tests.support.tables import read_report, write_table

NULL_MARKERS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
}


def parse_record(record):
    """Parse a record with Python's strict CSV reader, returning None if it is empty or malformed."""
    try:
        return next(csv.reader([record], strict=True)) if record else None
    except csv.Error:
        return None


def number(cell):
    try:
        value = (
            float(cell)
            if re.fullmatch(r"[ \t]*[-+.eE0-9]+[ \t]*", cell or "")
            else math.nan
        )
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def reference_split_records(content):
    """Yield (zero-based start line, text) for each record, restarting Python's strict CSV reader at each one."""
    lines, start_line = content.removesuffix("\n").split("\n"), 1
    yield 0, lines[0].removesuffix("\r")
    while start_line < len(lines):
        reader = csv.reader((line + "\n" for line in lines[start_line:]), strict=True)
        try:
            n_lines = next(reader.line_num for _ in reader)
        except csv.Error:
            n_lines = 1
        yield start_line, "\n".join(
            lines[start_line : start_line + n_lines]
        ).removesuffix("\r")
        start_line += n_lines


def resolve_column_name(headers, *candidates):
    for candidate in candidates:
        case_insensitive_matches = [
            index
            for index, name in enumerate(headers)
            if name.lower() == candidate.lower()
        ]
        if case_insensitive_matches:
            return (
                headers.index(candidate)
                if candidate in headers
                else case_insensitive_matches[-1]
            )
    return None


@pytest.fixture(scope="module")
def files(awkward):
    """Map each file id to (headers, accepted records by number, rejected record numbers, skipped record count)."""
    records_by_file, parsed = defaultdict(dict), {}
    for file_id, record_no, text in zip(
        *awkward.table("game_csv").to_pydict().values()
    ):
        records_by_file[file_id][record_no] = text
    for file_id, records in records_by_file.items():
        headers = [name.strip(" ") for name in parse_record(records.pop(0, None)) or []]
        fields = {
            record_no: parse_record(text) for record_no, text in records.items() if text
        }
        accepted = {
            record_no: [None if cell in NULL_MARKERS else cell for cell in cells]
            + [None] * (len(headers) - len(cells))
            for record_no, cells in fields.items()
            if cells and len(cells) <= len(headers)
        }
        parsed[file_id] = (
            headers,
            accepted,
            fields.keys() - accepted.keys(),
            len(records) - len(fields),
        )
    return parsed


def test_ingest_casts_valid_records_and_quarantines_malformed_ones(
    spark, awkward, files, tmp_path
):
    expected = {}
    for file_id, (headers, accepted, _, _) in files.items():
        positions = {
            name: resolve_column_name(headers, name) for name in catalogue.COLUMN_TYPES
        }
        positions["rating"] = resolve_column_name(
            headers, "rating", "RatingClass", "rating_class"
        )
        for record_no, cells in accepted.items():
            row = {
                name: None if position is None else cells[position]
                for name, position in positions.items()
            }
            row |= {name: number(row[name]) for name in catalogue.NUMERIC_COLUMNS}
            row["game_id"] = (
                int(row["game_id"])
                if re.fullmatch("[0-9]+", row["game_id"] or "")
                else None
            )
            expected[file_id, record_no] = tuple(row.values())

    actual = ingest.csv_ingest(spark, awkward.path, tmp_path).collect()
    assert (
        len(actual) == len(expected)
        and {row[:2]: row[2:] for row in actual} == expected
    )
    rejected = spark.read.parquet(str(tmp_path / "rejected_records")).collect()
    assert sorted(row[:2] for row in rejected) == sorted(
        (key, no) for key, file in files.items() for no in file[2]
    )
    assert {row.reason for row in rejected} >= {"broken_quoting", "too_many_fields"}
    assert sorted(ingest.csv_rejected_records(spark, awkward.path).collect()) == sorted(
        rejected
    )
    assert read_catalogue(
        spark, f"{tmp_path}/games.parquet", id_column=None
    ).columns == list(catalogue.COLUMN_TYPES)


def test_column_types_are_inferred_from_all_values_in_file(spark, awkward, files):
    expected = []
    for file_id, (headers, accepted, _, _) in files.items():
        for index, name in enumerate(headers):
            values = [
                cells[index] for cells in accepted.values() if cells[index] is not None
            ]
            n_text = sum(number(value) is None for value in values)
            is_integer = len(values) == len(accepted) and not re.search(
                "[.eE]", "".join(values)
            )
            column_type = (
                "text"
                if n_text or not accepted
                else "integer" if is_integer else "float"
            )
            expected.append(
                (
                    file_id,
                    index,
                    name,
                    len(values),
                    len(accepted) - len(values),
                    n_text,
                    column_type,
                )
            )
    assert sorted(
        map(tuple, ingest.csv_column_types(spark, awkward.path).collect())
    ) == sorted(expected)


def test_file_check_reports_label_and_target_columns(spark, awkward, files):
    expected = []
    for file_id, (headers, accepted, rejected, n_skipped) in files.items():
        positions = resolve_column_name(
            headers, "rating", "RatingClass", "rating_class"
        ), resolve_column_name(headers, "num_owned", "game_weight")
        rating, target = (
            None if position is None else headers[position] for position in positions
        )
        prefix_counts = [
            sum(
                name.lower().startswith((f"{prefix}_", f"{prefix}:"))
                for name in headers
            )
            for prefix in ("cat", "rank")
        ]
        status = "no_rating" if not rating else "ok" if target else "no_target"
        expected.append(
            (
                file_id,
                len(headers),
                *prefix_counts,
                rating,
                target,
                len(accepted),
                len(rejected),
                n_skipped,
                status,
            )
        )
    assert sorted(
        map(tuple, ingest.csv_file_check(spark, awkward.path).collect())
    ) == sorted(expected)


def test_external_csv_column_names_and_types_are_normalised(spark, tmp_path):
    lines = [
        "\ufeffKey,Name, YearPublished ,NUM_OWNED,Cat:War,RatingClass,Box.Size,Remark",
        '9007199254740993,"Two\nlines",1999,junk,True,Low,1.5,NA',
        "2,007, 2001 ,12,FALSE,,2,fine",
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    games = read_catalogue(spark, str(tmp_path / "export.csv"), id_column="key")
    assert (
        games.columns
        == "game_id game_name year_published num_owned cat_war rating box_size remark".split()
    )
    assert sorted(games.collect()) == [
        (2, "007", 2001, 12, 0, None, 2.0, "fine"),
        (9007199254740993, "Two\nlines", 1999, None, 1, "Low", 1.5, None),
    ]
    with pytest.raises(MissingColumnError, match="game_id"):
        read_catalogue(spark, str(tmp_path / "export.csv"))
    with pytest.raises(MissingInputError, match="nowhere"):
        read_catalogue(spark, str(tmp_path / "nowhere"))


def test_missing_fields_are_padded_and_extra_fields_raise(spark, tmp_path):
    (tmp_path / "short.csv").write_text("game_id,game_name,rating\n1,Go\n\n2,Hex,Low\n")
    assert sorted(read_catalogue(spark, str(tmp_path / "short.csv")).collect()) == [
        (1, "Go", None),
        (2, "Hex", "Low"),
    ]
    (tmp_path / "long.csv").write_text("game_id,game_name,rating\n1,Go, Go,Low\n")
    with pytest.raises(Exception, match="more fields than the header: 1,Go, Go,Low"):
        read_catalogue(spark, str(tmp_path / "long.csv"))


def test_malformed_record_error_reports_file_and_line(spark, tmp_path):
    valid = [f"{game_id},Game,10,5,Low" for game_id in range(3, 101)]
    for name, malformed, expected_error in [
        ("unclosed.csv", '2,"Game,20,5,High', "a quote that is not closed"),
        ("shifted.csv", "2,Bad, name,20,,High", "more fields than the header"),
    ]:
        (tmp_path / name).write_text(
            "\n".join(
                [
                    "game_id,game_name,num_owned,num_wish,rating",
                    "1,Go",
                    malformed,
                    *valid,
                ]
            )
        )
        with pytest.raises(
            InvalidInputError, match=f"Line 3 of .*{name} has {expected_error}"
        ):
            read_catalogue(spark, str(tmp_path / name))
    (tmp_path / "other.csv").write_text("rating,game_id\nLow,1")
    with pytest.raises(InvalidInputError, match="different headers"):
        read_catalogue(spark, str(tmp_path))


def test_csv_folder_ingest_accounts_for_every_record(spark, tmp_path):
    exports = tmp_path / "exports"
    output = tmp_path / "output"
    exports.mkdir()
    lines = [
        "GameId,Description,Cat:Story",
        '1,"two\r\n\r\nlines",1',
        "",
        '2,"open,0',
        '3,"x"y,1',
        "4,,1,",
        "5,NA",
    ]
    (exports / "a.csv").write_bytes("\r\n".join(lines).encode())
    (exports / "b.csv").write_text("\n6,Low\n")
    (exports / "c.csv").write_text("RATING_CLASS,game_id\nLow,7\n")
    for _ in range(2):
        actual = csv_folder.run(spark, str(exports), output).orderBy("file", "line_no")
    assert list(
        map(
            tuple,
            actual.select(
                "line_no", "verdict", "game_id", "description", "cat_story"
            ).collect(),
        )
    ) == [
        (2, "accepted", 1, "two\r\n\r\nlines", 1.0),
        (6, "bad_quoting", None, None, None),
        (7, "bad_quoting", None, None, None),
        (8, "too_many_fields", None, None, None),
        (9, "accepted", 5, None, None),
        (2, "no_header", None, None, None),
        (2, "accepted", 7, None, None),
    ]
    rejected = (
        spark.read.parquet(str(output / "rejected_records"))
        .orderBy("file", "line_no")
        .collect()
    )
    assert [row.record_text for row in rejected] == [*lines[3:6], "6,Low"]
    assert list(read_report(output, "record_counts").n_records) == [2, 2, 1, 1, 1]
    games = read_catalogue(spark, str(output / "games.parquet"))
    assert (
        games.columns == list(catalogue.COLUMN_TYPES)
        and games.filter("rating = 'Low'").count() == 1
    )


def test_merge_keeps_full_record_from_highest_priority_source(spark, awkward, tmp_path):
    def coerce_row(row, convert):
        return {
            name: convert(row[name]) if name in catalogue.NUMERIC_COLUMNS else row[name]
            for name in catalogue.COLUMN_TYPES
        }

    def finite_or_none(value):
        return value if value is not None and math.isfinite(value) else None

    versions = defaultdict(dict)
    for row in awkward.table("game_updates").to_pylist():
        changed_at = row["sent_at"] or row["received_at"]
        versions[row["game_id"]][3, changed_at, row["update_id"]] = (
            "update",
            coerce_row(row, finite_or_none),
        )
    for row in awkward.table("games").to_pylist():
        versions[row["game_id"]][2,] = "catalogue", coerce_row(row, finite_or_none)
    for row in ingest.csv_ingest(spark, awkward.path).collect():
        versions[row.game_id][1, row.file_id, row.record_no] = "csv", coerce_row(
            row, finite_or_none
        )
    for raw_row in awkward.table("game_sheets").to_pylist():
        row = {
            name: None if cell in NULL_MARKERS else cell
            for name, cell in raw_row.items()
        }
        row["game_id"] = (
            int(row["game_id"])
            if re.fullmatch("[0-9]+", row["game_id"] or "")
            else None
        )
        versions[row["game_id"]][0, row["row_id"]] = "sheet", coerce_row(row, number)
    n_null_ids = len(versions.pop(None, ()))

    actual = catalogue_merge_job(spark, awkward.path, tmp_path).collect()
    assert len(actual) == len(versions) and {row.source_name for row in actual} >= {
        "update",
        "catalogue",
        "csv",
    }
    for row in actual:
        source, values = versions[row.game_id][max(versions[row.game_id])]
        assert tuple(row) == (*values.values(), source, len(versions[row.game_id]))
    n_rejected = ingest.csv_rejected_records(spark, awkward.path).count()
    assert (
        spark.read.parquet(str(tmp_path / "set_aside")).count()
        == n_null_ids + n_rejected
    )
    assert read_games(spark, str(tmp_path)).columns == list(catalogue.COLUMN_TYPES)


def test_feature_roles_of_string_columns_are_inferred_from_values(spark, tmp_path):
    columns = {
        "entry": ["1", "2", "3", "4"],
        "game_id": ["7", "7", "8", "9"],
        "rating": ["Low", "High", "high", "junk"],
        "min_players": ["0", "2-4", " 3 ", "2"],
        "num_wish": ["0", "NA", "2e0", "-5"],
        "num_want": ["1", "2", "3", "1,200"],
        "is_boxed": ["1", "", "0", "maybe"],
        "cat_story": ["yes", "2", "0.7", "1"],
        "rank_story": ["1", "0", "1", "0"],
    }
    path = write_table(tmp_path, "sheet", pa.table(columns))
    actual = (
        features.model_features(spark, path, tmp_path, id_column="entry")
        .orderBy("entry")
        .collect()
    )
    values_by_feature = defaultdict(list)
    for row in actual:
        values_by_feature[row.feature, row.feature_role].append(row.x)
    assert values_by_feature == {
        ("min_players", "numeric"): [None, None, 3],
        ("num_wish", "numeric"): [0, None, pytest.approx(math.log(3))],
        ("is_boxed", "binary"): [1, 0, 0],
        ("cat_story", "binary"): [0, 1, 0],
    }
    assert read_report(tmp_path, "input_counts").values.tolist() == [[3, 1, 4, 2, 2]]


def test_duplicate_ids_raise_unless_surrogate_keys_are_generated(spark, tmp_path):
    (tmp_path / "export.csv").write_text("game_id,rating\n7,Low\n7,High\n8,Low\n")
    with pytest.raises(InvalidInputError, match="2 of them have the id 7"):
        read_catalogue(spark, str(tmp_path))
    assert (
        read_catalogue(spark, str(tmp_path), id_column=None)
        .select("game_id")
        .distinct()
        .count()
        == 3
    )


@pytest.mark.parametrize(
    ("headers", "position"),
    [
        (["RATING", "rating ", "rating"], 1),
        (["Rating", "RATING"], 1),
        (["rating_class", "RATING"], 1),
        (["x"], None),
    ],
)
def test_find_header_prefers_exact_over_case_insensitive_match(headers, position):
    assert find_header(headers, catalogue.RATING_HEADERS) == position
