"""The warehouse's star schema: seven dimensions and three facts, with their constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from wardlens.functions.constraints import Constraints
from wardlens.sources.schemas import CARE_FLAGS, DEGREES, MEASURE, TEXT
from wardlens.sources.store import Release


@dataclass(frozen=True)
class Field:
    """A warehouse column: its type and the constraints declared on it."""

    type: DataType = field(default_factory=lambda: TEXT)
    required: bool = False
    length: int | None = None
    parent: "Table | None" = None


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table. Besides its fields it has the primary key ``id``, a UUID.

    Its files are laid out for finding the rows of a few values of ``lookup_key``.
    """

    name: str
    fields: Mapping[str, Field] = field(repr=False)
    lookup_key: str | None = None

    @property
    def schema(self) -> StructType:
        """The stored columns."""
        columns = [
            StructField(name, f.type, not f.required) for name, f in self.fields.items()
        ]
        return StructType([StructField("id", TEXT, False), *columns])

    @property
    def constraints(self) -> Constraints:
        """The required columns and the length limits."""
        return Constraints(
            ("id", *(name for name, f in self.fields.items() if f.required)),
            {name: f.length for name, f in self.fields.items() if f.length},
        )

    @property
    def parents(self) -> dict[str, "Table"]:
        """The foreign keys, each with the table whose ``id`` it holds."""
        return {name: f.parent for name, f in self.fields.items() if f.parent}

    def conform(self, rows: DataFrame, *extra: str) -> DataFrame:
        """The table's own columns of the rows, in its order and types, then ``extra`` ones."""
        own = [
            f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in self.schema
        ]
        return rows.selectExpr(*own, *extra)


DIM_PERIODS = Table(
    "dim_tempos",
    {
        "ano": Field(IntegerType(), required=True),
        "mes": Field(IntegerType(), required=True),
    },
)
DIM_LOCALITIES = Table(
    "dim_localidades",
    {
        "municipio_cod_correios": Field(required=True),
        "municipio_nome": Field(required=True, length=256),
        "regiao_nome": Field(required=True, length=256),
        "regiao_descricao": Field(required=True, length=4000),
        "bairro_cod_correios": Field(LongType(), required=True),
        "bairro_nome": Field(required=True, length=256),
        "bairro_area_ha": Field(MEASURE),
        "bairro_populacao": Field(IntegerType()),
        "bairro_renda_media": Field(MEASURE),
    },
)
DIM_FACILITIES = Table(
    "dim_estabelecimentos",
    {
        "codigo_unidade": Field(required=True, length=13),
        "cnes": Field(length=7),
        "razao_social": Field(),
        "nome_fantasia": Field(),
        "logradouro": Field(),
        "endereco": Field(),
        "complemento": Field(),
        "cep": Field(length=8),
        "latitude": Field(DEGREES),
        "longitude": Field(DEGREES),
    },
    lookup_key="codigo_unidade",
)
DIM_FACILITY_TYPES = Table("dim_tipos_estabelecimentos", {"nome": Field(required=True)})
DIM_PROVIDER_TYPES = Table("dim_tipos_prestadores", {"nome": Field(required=True)})
DIM_SERVICES = Table(
    "dim_servicos",
    {
        "codigo": Field(required=True),
        "descricao": Field(required=True),
        "ativo": Field(BooleanType(), required=True),
    },
)
DIM_ACCREDITATIONS = Table(
    "dim_habilitacoes",
    {
        "codigo": Field(required=True),
        "descricao": Field(required=True),
        "apelido": Field(),
        "ativo": Field(BooleanType(), required=True),
    },
)
FACT_CAPACITY = Table(
    "fact_estabelecimentos_capacidades",
    {
        "id_tempo": Field(required=True, parent=DIM_PERIODS),
        "id_localidade": Field(required=True, parent=DIM_LOCALITIES),
        "id_estabelecimento": Field(required=True, parent=DIM_FACILITIES),
        "id_tipo_estabelecimento": Field(required=True, parent=DIM_FACILITY_TYPES),
        "id_tipo_prestador": Field(required=True, parent=DIM_PROVIDER_TYPES),
        "leitos": Field(LongType()),
        "leitos_sus": Field(LongType()),
        "atende_sus": Field(BooleanType()),
        # The registry rows behind the row, and so how many times each bed report counts in it.
        "repeticoes": Field(LongType()),
    },
    lookup_key="id_estabelecimento",
)
FACT_SERVICES = Table(
    "fact_estabelecimentos_servicos",
    {
        "id_estabelecimento_capacidade": Field(required=True, parent=FACT_CAPACITY),
        "id_servico": Field(parent=DIM_SERVICES),
        "ds_servico_especializado": Field(),
        **dict.fromkeys(CARE_FLAGS, Field(BooleanType())),
    },
    lookup_key="id_estabelecimento_capacidade",
)
FACT_ACCREDITATIONS = Table(
    "fact_estabelecimentos_habilitacoes",
    {
        "id_estabelecimento_capacidade": Field(required=True, parent=FACT_CAPACITY),
        "id_habilitacao": Field(parent=DIM_ACCREDITATIONS),
    },
    lookup_key="id_estabelecimento_capacidade",
)

DIMENSIONS = (
    DIM_PERIODS,
    DIM_LOCALITIES,
    DIM_FACILITIES,
    DIM_FACILITY_TYPES,
    DIM_PROVIDER_TYPES,
    DIM_SERVICES,
    DIM_ACCREDITATIONS,
)
TYPE_DIMENSIONS = (DIM_FACILITY_TYPES, DIM_PROVIDER_TYPES)
DETAIL_FACTS = (FACT_SERVICES, FACT_ACCREDITATIONS)
# The names under which reports count the rows of the detail facts.
DETAIL_COUNTS = {
    "service_rows": FACT_SERVICES,
    "accreditation_rows": FACT_ACCREDITATIONS,
}
FACTS = (FACT_CAPACITY, *DETAIL_FACTS)
TABLES = (*DIMENSIONS, *FACTS)


def create_warehouse(release: Release) -> None:
    """Declare those of the ten typed tables that do not exist yet."""
    for table in TABLES:
        release.create(table.name, table.schema, table.lookup_key)


def append_table(release: Release, table: Table, rows: DataFrame) -> None:
    """Add rows to a table like SQL's ``INSERT ... SELECT``: columns match by position."""
    release.append(table.name, table.conform(rows.toDF(*table.schema.names)))
