"""Check the reports and audits against hand-computed results for a small synthetic town.

The town lies along the equator. Facility 1 is duplicated, facility 2 has moved from Ilha to
São José, facility 3 needs a correction rule, 4 matches no neighbourhood, and 5 has a
postcode that exceeds the length limit.
"""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests.awkward import make_square_topology
from tests.support import (
    CITY,
    accreditation,
    bed_row,
    code,
    deliver,
    facility_row,
    neighbourhood_row,
    collect_sorted_rows,
    correction_rule_row,
    service,
)
from wardlens.catalogue import discover_jobs

KM_PER_DEGREE = 6371 * math.pi / 180
PRIVATE_PROVIDER = {"tipo_prestador": "PRIVADO", "atende_sus": "Não"}
ADDRESS = {"no_logradouro": "RUA A", "nu_endereco": "1"}
ONE, TWO, THREE, FOUR, FIVE, UNKNOWN = map(code, (1, 2, 3, 4, 5, 9))

TOWN_TABLES = {
    "gazetteer": [
        neighbourhood_row(1, "Centro", "Norte", 100, 2, (0, 10.005)),
        neighbourhood_row(2, "Ilha", "Norte", 300, 4, (0, 10.015)),
        neighbourhood_row(3, "São José", "Sul", 600, 1, (0, 10.035)),
        neighbourhood_row(4, "Mata", "Leste", 0, None, (0, 10.055)),
        neighbourhood_row(5, "Serra", "Oeste", 1_000, 3, (0, 10.5)),
    ],
    "facilities": [
        *[facility_row(1, at=(0, 10.005), tipo_estabelecimento="HOSPITAL")] * 2,
        facility_row(2, "Ilha", (0, 10.03), "2023-01-01", **PRIVATE_PROVIDER),
        facility_row(2, "São José", (0, 10.03), **PRIVATE_PROVIDER),
        facility_row(3, "CNTRO", (0, 10.025), no_fantasia="Boa", **ADDRESS),
        facility_row(
            4,
            "SAO JOSEE",
            (0, 10.045),
            no_fantasia="BOA ",
            no_razao_social="B",
            **ADDRESS,
        ),
        facility_row(5, "Ilha", no_razao_social="b", co_cep="90000-000", **ADDRESS),
    ],
    "rules": [
        correction_rule_row(1, "CNTRO", "Centro"),
        correction_rule_row(2, "CENTRO", "Cntro"),
    ],
    "beds": [
        bed_row(1, 10, 8),
        bed_row(1, -1, None, kind="02"),
        bed_row(1, 6, 6, "2024/02"),
        bed_row(1, 4, 2, "2023/03"),
        bed_row(1, 1, 1, "2024-03"),
        bed_row(2, 5, 0),
        bed_row(3, 3, 1, "2024/02"),
        bed_row(9, 7, 7),
    ],
    "services": [
        *[service(1)] * 2,
        service(2, "001", "Exames", ambulatorial_sus="Não", ambulatorial="Sim"),
        service(2, "00A", "RAIO X"),
        service(3, "00a", "RADIOLOGIA"),
        service(3, None),
    ],
    "accreditations": [
        accreditation(1),
        accreditation(2),
        accreditation(3, "0202", "CARDIO"),
        accreditation(3, "0303", "NÃO ACHOU"),
    ],
    "maps": [
        {
            "doc_id": "town",
            "co_municipio": CITY,
            "topojson": json.dumps(
                make_square_topology((-0.02, 10), ["Norte", "Sul", "Leste"])
            ),
        }
    ],
}


class ExampleCase(NamedTuple):
    columns: str
    rows: list[tuple]
    where: str = "true"
    options: tuple = ()


CLEANING_AND_AUDIT_CASES = {
    "current_facilities": ExampleCase(
        "co_unidade bairro_cod_correios leitos",
        [(ONE, 1, 10), (TWO, 3, 5), (THREE, 1, 0), (FOUR, None, 0), (FIVE, 2, 0)],
    ),
    "unmatched_neighbourhoods": ExampleCase(
        "no_bairro row_count is_rule_target", [("SAO JOSEE", 1, False)]
    ),
    "suggest_alias_rules": ExampleCase(
        "bairro_nome edit_distance tied_candidates", [("São José", 1, 1)]
    ),
    "duplicate_facility_groups": ExampleCase(
        "co_unidade group_code group_size",
        [(facility, THREE, 3) for facility in (THREE, FOUR, FIVE)],
    ),
    "audit_primary_keys": ExampleCase(
        "key_1 key_2 row_count has_null",
        [
            (ONE, None, 2, False),
            (ONE, "001", 2, False),
            (TWO, None, 2, False),
            (THREE, None, 1, True),
        ],
    ),
    "audit_foreign_keys": ExampleCase(
        "missing_value row_count", [(UNKNOWN, 1), ("Cntro", 1)]
    ),
    "audit_not_null": ExampleCase(
        "column_name total_rows null_rows",
        [("co_servico", 6, 1)],
        "null_rows + empty_rows > 0",
    ),
    "audit_column_types": ExampleCase(
        "column_name checked_rows least_bad_value",
        [("co_cep", 1, "90000-000"), ("competencia", 8, "2024-03")],
        "bad_rows > 0",
    ),
    "reconcile_bed_totals": ExampleCase(
        "co_unidade source_beds capacity_rows fact_beds verdict",
        [
            (ONE, 9, 1, 18, "multiplied"),
            (TWO, 5, 4, 20, "multiplied"),
            (UNKNOWN, 7, 0, 0, "lost"),
        ],
    ),
    "code_label_conflicts": ExampleCase(
        "codigo descricao is_usual",
        [("00a", "radiologia", True), ("00a", "raio x", False)],
    ),
    "audit_label_recoding": ExampleCase(
        "loaded intended", [("DESCONHECIDO", "CARDIO"), ("NÃO ACHOU", "DESCONHECIDO")]
    ),
    "detail_fact_inflation": ExampleCase(
        "fact_rows distinct_rows",
        [(2 + 8 + 2, 1 + 4 + 2), (4 + 8 + 16 + 2, 1 + 4 + 8 + 2)],
    ),
    "load_fact_accreditations": ExampleCase(
        "codigo_unidade bairro_cod_correios",
        [(ONE, 1)] * 2 + [(TWO, 2)] * 4 + [(TWO, 3)] * 4 + [(THREE, 1)] * 2,
    ),
}
REGION_AND_BED_CASES = {
    "weighted_region_profiles": ExampleCase(
        "tipo_prestador neighbourhoods populacao renda_media",
        [(None, 2, 400, 3.5), ("PRIVADO", 1, 300, 4), ("PÚBLICO", 1, 100, 2)],
        "regiao_nome = 'Norte'",
    ),
    "capacity_cube": ExampleCase(
        "regiao_nome capacity_rows facilities leitos",
        [(None, 6, 3, 38), ("Norte", 4, 3, 28), ("Sul", 2, 1, 10)],
        "tipo_estabelecimento IS NULL AND tipo_prestador IS NULL AND atende_sus IS NULL",
    ),
    "region_service_availability": ExampleCase(
        "regiao_nome facilities ambulatorial_sus ambulatorial facilities_per_10k",
        [("Norte", 2, 1, 1, 50), ("Sul", 1, 0, 1, 100 / 6)],
        "co_servico = '001'",
    ),
    "region_accreditation_counts": ExampleCase(
        "regiao_nome facilities sus_facilities municipal_share",
        [("Norte", 2, 1, 1), ("Sul", 1, 0, 0.5)],
        "co_habilitacao = '0101'",
    ),
    "facility_month_bed_totals": ExampleCase(
        "competencia bed_rows leitos leitos_sus",
        [
            ("2023/03", 1, 4, 2),
            ("2024-03", 1, 1, 1),
            ("2024/02", 1, 6, 6),
            ("2024/03", 2, 9, 8),
        ],
        f"co_unidade = '{ONE}'",
    ),
    "beds_by_facility": ExampleCase(
        "co_unidade leitos leitos_sus", [(ONE, 18, 16), (TWO, 10, 0)]
    ),
    "monthly_bed_trend": ExampleCase(
        "competencia facilities leitos change_month change_year",
        [
            ("2023/03", 1, 4, None, None),
            ("2024/02", 2, 9, None, None),
            ("2024/03", 3, 22, 13, 18),
        ],
    ),
    "bed_reporting_gaps": ExampleCase(
        "first_missing last_missing months_missing leitos_before leitos_after",
        [("2023/04", "2024/01", 10, 4, 6)],
    ),
    "lapsed_bed_reporters": ExampleCase(
        "co_unidade competencia leitos", [(THREE, "2024/02", 3)]
    ),
}
AVAILABILITY_AND_ACCESS_CASES = {
    "availability_rollup": ExampleCase(
        "geo_level populacao facilities facilities_per_10k",
        [
            ("municipio", 2_000, 4, 20),
            ("regiao", 0, 0, None),
            ("regiao", 400, 3, 75),
            ("regiao", 600, 1, 100 / 6),
            ("regiao", 1_000, 0, 0),
            ("total", 2_000, 4, 20),
        ],
        "geo_level != 'bairro'",
    ),
    "income_quintile_availability": ExampleCase(
        "quintile populacao facilities leitos_sus",
        [(1, 600, 1, 0), (2, 1_100, 2, 8), (5, 300, 1, 0)],
    ),
    "availability_inequality": ExampleCase(
        "neighbourhoods gini_facilities gini_leitos_sus",
        [(4, (500 + 1_100 + 2_000 + 300 + 1_000 + 1_000) / (2_000 * 4), 1_900 / 2_000)],
    ),
    "service_coverage_gaps": ExampleCase(
        "bairro_cod_correios providers_in_region providers_in_municipality",
        [(2, 1, 2), (4, 0, 2), (5, 0, 2)],
        "co_servico = '00a'",
    ),
    "sole_sus_providers": ExampleCase(
        "co_servico co_unidade other_providers", [("001", ONE, 1)]
    ),
    "nearest_sus_beds": ExampleCase(
        "co_unidade distance_km",
        [(ONE, degrees * KM_PER_DEGREE) for degrees in (0, 0.01, 0.03, 0.05, 0.495)],
    ),
    "nearest_service_provider": ExampleCase(
        "bairro_cod_correios co_unidade",
        [(1, THREE), (2, THREE), (3, TWO), (4, TWO), (5, TWO)],
        "co_servico = '00a'",
    ),
    "facilities_within_reach": ExampleCase(
        "bairro_cod_correios facilities sus_facilities facility_types leitos",
        [
            (1, 1, 1, 1, 10),
            (2, 3, 2, 2, 15),
            (3, 3, 2, 1, 5),
            (4, 1, 1, 1, 0),
            (5, 0, 0, 0, 0),
        ],
    ),
    # The 8 beds are shared among the 1,000 residents in the catchment, so all are accounted for.
    "catchment_bed_access": ExampleCase(
        "bairro_cod_correios access_per_10k", [(1, 80), (2, 80), (3, 80), (5, 0)]
    ),
    "care_hubs": ExampleCase(
        "hub_code facilities sus_facilities leitos longitude",
        [(TWO, 2, 1, 5, 10.0275)],
        options=(("distance_km", 0.6), ("min_facilities", 2)),
    ),
    "service_region_hops": ExampleCase(
        "regiao_nome hops nearest_region",
        [
            ("Leste", 2, "Norte"),
            ("Norte", 0, "Norte"),
            ("Oeste", None, None),
            ("Sul", 1, "Norte"),
        ],
        "co_servico = '001'",
    ),
    "site_new_facilities": ExampleCase(
        "pick_number bairro_cod_correios newly_covered still_uncovered",
        [(1, 5, 1_000, 600), (2, 3, 600, 0)],
    ),
}
MAP_CASES = {
    "region_adjacency": ExampleCase(
        "region_a region_b border_length",
        [("Leste", "Sul", 0.04), ("Norte", "Sul", 0.04)],
    ),
    "audit_boundaries": ExampleCase(
        "polygons open_rings unknown_polygons missing_regions", [(3, 0, 0, 1)]
    ),
    "locate_facilities_in_regions": ExampleCase(
        "co_unidade status",
        [(THREE, "conflict"), (FOUR, "map_only"), (FIVE, "no_point")],
        "status != 'agree'",
    ),
    "facility_density_grid": ExampleCase(
        "cells_per_degree cell_x facilities",
        [
            (1, 10, 4),
            (10, 100, 4),
            *((100, x, 1) for x in (1_000, 1_002, 1_003, 1_004)),
        ],
    ),
}
CASES = (
    CLEANING_AND_AUDIT_CASES
    | REGION_AND_BED_CASES
    | AVAILABILITY_AND_ACCESS_CASES
    | MAP_CASES
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""
    source_dir = deliver(tmp_path_factory.mktemp("town"), **TOWN_TABLES)

    def run_job(name: str) -> list[tuple]:
        result_df = discover_jobs()[name](
            spark, source_dir, **dict(CASES[name].options)
        )
        return collect_sorted_rows(
            result_df.filter(CASES[name].where), *CASES[name].columns.split()
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        params["name"]: pool.submit(run_job, params["name"])
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_results(results, name):
    assert results[name].result() == [pytest.approx(row) for row in CASES[name].rows]
