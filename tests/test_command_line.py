from __future__ import annotations

import inspect

import pytest

from wardlight.__main__ import main, parse_options
from wardlight.jobs import all_jobs

JOBS = all_jobs()


def test_every_job_has_docstring_and_no_required_options():
    for job in JOBS.values():
        assert inspect.getdoc(job)
        inspect.signature(job).bind("spark", "source")


def test_options_are_parsed_by_parameter_type():
    assert parse_options(JOBS["warehouse_setup"], ["procedure_code=42820"]) == {
        "procedure_code": "42820"
    }
    options = parse_options(
        JOBS["widget_aggregate"], ['by=["region"]', "min_encounters=5"]
    )
    assert options == {"by": ["region"], "min_encounters": 5}
    with pytest.raises(ValueError, match="no option 'colour'"):
        parse_options(JOBS["widget_aggregate"], ["colour=red"])


def test_job_writes_result_to_output_path(spark, awkward, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "top_providers_by_readmit",
            "--folder",
            awkward,
            "top=3",
            "min_encounters=1",
            "--output",
            output_path,
        ]
    )
    assert sorted(row.place for row in spark.read.parquet(output_path).collect()) == [
        1,
        2,
        3,
    ]
