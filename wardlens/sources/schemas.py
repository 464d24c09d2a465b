"""Names and declared schemas of the source tables."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FACILITIES = "estabelecimentos"
BEDS = "rl_estab_complementar"
SERVICES = "estabelecimentos_servicos"
ACCREDITATIONS = "estabelecimentos_habilitacoes"
GAZETTEER = "localidades"
RULES = "regras_bairro"
MAPS = "malhas_regioes"

TEXT = StringType()
DEGREES = DecimalType(18, 14)
MEASURE = DecimalType(18, 2)

# Flags for whether a service is offered as outpatient or inpatient care, each SUS and non-SUS.
CARE_FLAGS = ("ambulatorial_sus", "ambulatorial", "hospitalar_sus", "hospitalar")


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    FACILITIES: _schema(
        co_unidade=TEXT,
        co_cnes=TEXT,
        no_razao_social=TEXT,
        no_fantasia=TEXT,
        no_logradouro=TEXT,
        nu_endereco=TEXT,
        no_complemento=TEXT,
        co_cep=TEXT,
        nu_latitude=DEGREES,
        nu_longitude=DEGREES,
        no_bairro=TEXT,
        tipo_estabelecimento=TEXT,
        tipo_prestador=TEXT,
        atende_sus=TEXT,
        dt_atualizacao=TimestampType(),
    ),
    BEDS: _schema(
        co_unidade=TEXT,
        competencia=TEXT,
        co_leito=TEXT,
        qt_exist=IntegerType(),
        qt_sus=IntegerType(),
        dt_atualizacao=TimestampType(),
    ),
    SERVICES: _schema(
        co_unidade=TEXT,
        co_servico=TEXT,
        ds_servico_especializado=TEXT,
        **dict.fromkeys(CARE_FLAGS, TEXT),
    ),
    ACCREDITATIONS: _schema(co_unidade=TEXT, co_habilitacao=TEXT, no_habilitacao=TEXT),
    GAZETTEER: _schema(
        bairro_cod_correios=LongType(),
        municipio_cod_correios=TEXT,
        municipio_nome=TEXT,
        regiao_nome=TEXT,
        regiao_descricao=TEXT,
        bairro_nome=TEXT,
        bairro_area_ha=MEASURE,
        bairro_populacao=IntegerType(),
        bairro_renda_media=MEASURE,
        bairro_latitude=DEGREES,
        bairro_longitude=DEGREES,
    ),
    RULES: _schema(
        seq=LongType(),
        co_municipio=TEXT,
        bairro_origem=TEXT,
        nu_endereco=TEXT,
        bairro_destino=TEXT,
    ),
    MAPS: _schema(doc_id=TEXT, co_municipio=TEXT, topojson=TEXT),
}

FACILITY_COLUMNS = tuple(SCHEMAS[FACILITIES].names)
BED_COLUMNS = tuple(SCHEMAS[BEDS].names)
