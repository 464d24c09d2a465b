"""Small synthetic registry dataset with a high rate of otherwise rare data quality issues."""

import json
import random

from tests.support import (
    CITY,
    accreditation,
    bed_row,
    code,
    facility_row,
    neighbourhood_row,
    correction_rule_row,
    service,
)

NEIGHBOURHOOD_NAMES = [
    "Centro",
    "CENTRO",
    "São José",
    "São José",
    "Sé",
    "Vila Nova",
    "Ilha",
    "",
    " ",
]
MISSPELLED_NAMES = ["CNTRO", "SAO JOSE ", "SE", "VILA NOVAS", "Fora", "XY"]
REGIONS = ["Norte", "Sul", "Leste", "Oeste"]
FLAGS = ["Sim", "Sim", "Não", "sim", "Sim ", "", None]
STREET_NUMBERS = ["1", "2", " 1", "S/N", "", None]
MONTHS = ["2023/03", "2023/12", "2024/01", "2024/02", "2024/03", "2024/03", "2024/05"]
INVALID_MONTHS = ["2024/13", "2024/03 ", "2024/03\n", "202403", "２０２４/03", "", None]
TIMESTAMPS = [
    "2024-03-31T23:59:59",
    "2024-04-01T00:00:00",
    "2024-05-01T00:00:00",
    "2023-01-09",
    None,
]

# One municipality is on the antimeridian, one is near a pole, and one is not in the gazetteer.
MUNICIPALITY_CENTRES = {
    CITY: (-30.0, -51.0),
    "110001": (0.0, 179.98),
    "110002": (89.95, 10.0),
}
UNLISTED_MUNICIPALITY = "990001"


def make_square_topology(
    origin: tuple[float, float], region_names: list[str | None]
) -> dict:
    """Build a TopoJSON row of regions, each 0.02 degrees wide, with shared vertical edges."""
    vertical_arcs = [
        [[200 * i, 0], [0, 130], [0, 270]] for i in range(len(region_names) + 1)
    ]
    arcs, geometries = list(vertical_arcs), []
    for i, name in enumerate(region_names):
        arcs += [[[200 * i, 0], [200, 0]], [[200 * i + 200, 400], [-200, 0]]]
        ring = [len(arcs) - 2, i + 1, len(arcs) - 1, ~i]
        properties = {"Nome da Região": name} if name else {}
        geometries.append({"type": "Polygon", "arcs": [ring], "properties": properties})
    return {
        "type": "Topology",
        "objects": {
            "regions": {"type": "GeometryCollection", "geometries": geometries}
        },
        "arcs": arcs,
        "transform": {"scale": [1e-4, 1e-4], "translate": [origin[1], origin[0]]},
    }


def _make_map_documents() -> list[dict]:
    complex_map = make_square_topology(
        MUNICIPALITY_CENTRES[CITY], ["Norte", "Sul", "Centro-Sul", "Leste", None]
    )
    geometries = complex_map["objects"]["regions"]["geometries"]
    arc_offset = len(complex_map["arcs"])
    complex_map["arcs"] += [
        [[20, 20], [150, 0], [0, 300], [-150, 0], [0, -300]],
        [[60, 60], [60, 0], [0, 90], [-60, -90]],
        [[500, 500], [10, 0], [0, 10]],
    ]
    geometries[0]["arcs"] = [[arc_offset + 1], [~arc_offset], *geometries[0]["arcs"]]
    geometries[1]["arcs"] += [[arc_offset + 2], [999], []]
    geometries.insert(1, {"type": "MultiPolygon", "arcs": [[[0]]]})
    geometries.append({"type": "Polygon", "properties": {"Nome da Região": "Oeste"}})
    simple_map = make_square_topology(MUNICIPALITY_CENTRES["110001"], ["Sul", "Norte"])
    payloads = [
        (CITY, json.dumps(complex_map, indent=1)),
        (
            CITY,
            json.dumps(
                make_square_topology(MUNICIPALITY_CENTRES[CITY], ["Sul", "Oeste"]),
                ensure_ascii=False,
            ),
        ),
        ("110001", json.dumps(simple_map)),
        ("110001", json.dumps(simple_map)),
        ("110002", json.dumps(simple_map)[:-1]),
        (
            "110002",
            json.dumps(
                {**simple_map, "transform": {"scale": [1], "translate": [0, 0]}}
            ),
        ),
        (UNLISTED_MUNICIPALITY, json.dumps(simple_map) + " and more"),
    ]
    return [
        {"doc_id": f"map-{i}", "co_municipio": municipality, "topojson": payload}
        for i, (municipality, payload) in enumerate(payloads)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    municipalities = [CITY, *MUNICIPALITY_CENTRES, UNLISTED_MUNICIPALITY]

    def make_facility_code() -> str | None:
        valid_code = code(rng.randrange(1, 25), choice(municipalities))
        return (
            valid_code
            if rng.random() < 0.9
            else choice([None, "", "43", valid_code + " ", valid_code + "9"])
        )

    def make_coordinates(municipality: str) -> tuple:
        latitude, longitude = MUNICIPALITY_CENTRES.get(
            municipality, MUNICIPALITY_CENTRES[CITY]
        )
        if rng.random() < 0.25:
            bad_coordinates = [
                (None, longitude),
                (0, 0),
                (95, 10),
                (-latitude, -longitude),
                (-51.0, -30.0),
            ]
            return choice(
                [*bad_coordinates, *[(latitude + 0.01234, longitude + 0.00567)] * 4]
            )
        wrapped_longitude = (longitude + rng.random() * 0.06 + 180) % 360 - 180
        return latitude + rng.random() * 0.04, wrapped_longitude

    def make_facility_row() -> dict:
        facility_code = make_facility_code()
        return facility_row(
            facility_code,
            choice(
                [*NEIGHBOURHOOD_NAMES, *NEIGHBOURHOOD_NAMES, *MISSPELLED_NAMES, None]
            ),
            make_coordinates((facility_code or "")[:6]),
            choice(TIMESTAMPS),
            co_cnes=choice(["0000001", "0000001  ", "0000002", None, None, "00000003"]),
            no_razao_social=choice(["A|B LTDA", "a|b ltda ", "C LTDA", "", None]),
            no_fantasia=choice(["ÁGUA", "água", "agua", "😀", "\uffff", None]),
            no_logradouro=choice(["RUA A", " rua a", "RUA B", None]),
            nu_endereco=choice(STREET_NUMBERS),
            co_cep=choice(["90000001", "90000002 ", None, None, None, "90000-001"]),
            tipo_estabelecimento=choice(
                ["CLÍNICA", "clínica", "CLINICA", "POSTO", " ", "", None]
            ),
            tipo_prestador=choice(
                ["PÚBLICO", "Público", "PRIVADO", "PRIVADO", "", None]
            ),
            atende_sus=choice(FLAGS),
        )

    def make_bed_row() -> dict:
        counts = [choice([None, -3, 0, 4, 5, 10, 2**31 - 1]) for _ in range(2)]
        month = choice(MONTHS if rng.random() < 0.85 else INVALID_MONTHS)
        return bed_row(
            make_facility_code(),
            *counts,
            month,
            choice(["01", "02", "", None]),
            choice(TIMESTAMPS),
        )

    def make_service_row() -> dict:
        care_flags = (
            "ambulatorial_sus",
            "ambulatorial",
            "hospitalar_sus",
            "hospitalar",
        )
        service_code = choice(["01a", "01A", "002", "2", "", None, "unlabelled"])
        label = (
            None
            if service_code == "unlabelled"
            else choice(["VISÃO", "Visão", "PELE", "", None])
        )
        return service(
            make_facility_code(),
            service_code,
            label,
            **{flag: choice(FLAGS) for flag in care_flags},
        )

    def make_accreditation_row() -> dict:
        label = choice(["CARDIO", "NEURO", "NÃO ACHOU", "não achou", "UTI", "", None])
        return accreditation(
            make_facility_code(), choice(["0101", "010b", "010B", None]), label
        )

    def generate_with_duplicates(row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    gazetteer = [
        neighbourhood_row(
            100 * municipality_index + neighbourhood_index,
            choice(NEIGHBOURHOOD_NAMES),
            choice(REGIONS),
            choice([None, 0, 100, 100, 250, 4000, 2**31 - 1]),
            choice([None, 1.25, 1.25, 3.33, 8]),
            make_coordinates(municipality),
            municipio_cod_correios=municipality,
            municipio_nome=choice(["Cidade"] * 6 + ["C" + " " * 300, "C" * 257]),
            regiao_descricao=choice(["Zona", "Zona", "Outra zona"]),
        )
        for municipality_index, municipality in enumerate(MUNICIPALITY_CENTRES)
        for neighbourhood_index in range(14)
    ]
    rules = [
        correction_rule_row(
            seq,
            choice(NEIGHBOURHOOD_NAMES + MISSPELLED_NAMES),
            choice([*NEIGHBOURHOOD_NAMES, *MISSPELLED_NAMES[:2], None]),
            choice([None, None, "1", "2", ""]),
            choice(list(MUNICIPALITY_CENTRES)),
        )
        for seq in rng.sample(range(-500, 500), 45)
    ]
    return {
        "facilities": generate_with_duplicates(make_facility_row, 200),
        "beds": generate_with_duplicates(make_bed_row, 400) + [bed_row(1, 7, None)] * 2,
        "services": generate_with_duplicates(make_service_row, 250),
        "accreditations": generate_with_duplicates(make_accreditation_row, 100),
        "gazetteer": gazetteer,
        "rules": rules,
        "maps": _make_map_documents(),
    }
