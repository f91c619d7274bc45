"""The raw inputs of the lake, read by column name.

An input root holds one Parquet table per raw input: ``notifications``
(all text, as delivered), ``notification_lines`` (raw CSV lines),
``coordinates`` (map export), ``population`` (sheet export), ``states``,
``districts`` (territorial code list) and ``city_rings`` (boundary
rings).  Columns are always selected by name so that extra or reordered
source columns never shift values, and so that the Parquet scan reads
only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 43 notification columns, as delivered.
NOTIFICATION_COLUMNS: list[str] = [
    "DT_NOTIFIC", "SEM_NOT", "DT_SIN_PRI", "SG_UF_NOT", "ID_REGIONA", "CO_REGIONA",
    "ID_MUNICIP", "CO_MUN_NOT", "ID_UNIDADE", "CO_UNI_NOT", "CS_SEXO", "DT_NASC",
    "NU_IDADE_N", "CS_GESTANT", "CS_RACA", "CS_ESCOL_N", "ID_PAIS", "CO_PAIS",
    "SURTO_SG", "FEBRE", "TOSSE", "DISPNEIA", "DESC_RESP", "SATURACAO", "DIARREIA",
    "VOMITO", "OUTRO_DES", "FATOR_RISC", "HOSPITAL", "DT_INTERNA", "UTI",
    "CLASSI_FIN", "EVOLUCAO", "DT_EVOLUCA", "DT_DIGITA", "HISTO_VGM", "PCR_SARS2",
    "PAC_DSCBO", "DOR_ABD", "FADIGA", "PERD_OLFT", "PERD_PALA", "RES_IGG",
]

COORDINATE_COLUMNS: list[str] = [
    "GRANDES_RE", "NOME_UF", "NOME_MESOR", "NOME_MICRO", "NOME_MUNIC", "CODIGO_UF",
    "CODIGO_MUN", "xcoord", "ycoord", "area_perimeter_area", "area_perimeter_perimeter",
]

POPULATION_COLUMNS: list[str] = [
    "sheet_row", "uf", "cod_uf", "cod_munic", "nome_municipio", "populacao_estimada",
]

DISTRICT_COLUMNS: list[str] = [
    "uf", "mesorregiao_geografica", "nome_mesorregiao", "microrregiao_geografica",
    "nome_microrregiao", "municipio", "codigo_municipio_completo", "nome_municipio",
    "distrito", "codigo_distrito_completo", "nome_distrito",
]

INPUT_COLUMNS: dict[str, list[str]] = {
    "notifications": NOTIFICATION_COLUMNS,
    "notification_lines": ["file_name", "line_no", "line"],
    "coordinates": COORDINATE_COLUMNS,
    "population": POPULATION_COLUMNS,
    "states": ["code_uf", "uf_name", "uf"],
    "districts": DISTRICT_COLUMNS,
    "city_rings": ["shape_id", "ring_no", "is_hole", "points"],
}

INPUT_TABLES: list[str] = list(INPUT_COLUMNS)


def input_path(root: str, name: str) -> str:
    """Location of an input table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input table, its known columns selected by name."""
    df = spark.read.parquet(input_path(root, name))
    return df.select(*[f"`{c}`" for c in INPUT_COLUMNS[name]])


def load_inputs(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {n: load_input(spark, root, n) for n in (names or INPUT_TABLES)}
