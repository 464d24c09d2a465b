"""Tests for the command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from tests.support import bed_row, code, neighbourhood_row, collect_sorted_rows
from wardlens.catalogue import discover_jobs
from wardlens.cli import build_parser, main


def test_every_job_is_a_documented_command():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_options_are_parsed_using_job_parameter_types():
    arguments = (
        "backfill_capacity_months in --reload 2024/01 2024/02 --months-per-release 3"
    )
    options = build_parser().parse_args(arguments.split())
    assert (options.reload, options.months_per_release) == (["2024/01", "2024/02"], 3)


def test_save_writes_result_and_refuses_to_overwrite(spark, source, output):
    folder = source(beds=[bed_row(7, 12, 3, "2023/01"), bed_row(7, 1)])
    arguments = ["lookup_bed_rows", folder, "--facility", code(7), "--month", "2023/01"]
    main([*arguments, "--save", output, "--format", "csv"])
    assert collect_sorted_rows(
        spark.read.csv(output, header=True), "qt_exist", "qt_sus"
    ) == [("12", "3")]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main([*arguments, "--save", output])


def test_ad_hoc_sql_can_query_source_and_warehouse_tables(
    spark, source, output, capsys
):
    folder = source(
        gazetteer=[neighbourhood_row(1), neighbourhood_row(2, "Ilha", residents=4_221)]
    )
    main(["load_dim_localities", folder, "--warehouse", output])
    query = """
        SELECT sum(d.bairro_populacao), count(f.id)
        FROM dim_localidades d
        JOIN localidades USING (bairro_cod_correios)
        LEFT JOIN fact_estabelecimentos_capacidades f ON f.id_localidade = d.id"""
    main(["sql", folder, query, "--warehouse", output])
    assert "|4321 " in capsys.readouterr().out
