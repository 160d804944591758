import pytest

from ludomine.errors import SettingError
from ludomine.sources.outputs import OutputFolder
from tests.support.tables import read_report


def test_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "summary").mkdir()
    (tmp_path / "summary" / "mine.csv").write_text("id\n7\n")
    with pytest.raises(SettingError, match="not an earlier result"):
        OutputFolder.at(spark, tmp_path, "test").write_reports(
            {"summary": spark.range(3)}
        )
    assert list(read_report(tmp_path, "summary").id) == [7]


def test_parameters_round_trip_exactly(spark):
    output = OutputFolder.at(spark, None, "test")
    parameters = {"numbers": [0.1 + 0.2, float("inf"), None]}
    assert output.load_parameters("model") is None
    output.save_parameters("model", parameters)
    assert output.load_parameters("model") == parameters
    assert output.root.startswith(spark.sparkContext.getCheckpointDir())
