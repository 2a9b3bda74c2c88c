"""Raw datasets as they are landed, with declared schemas.

Every dataset is one Parquet table named after it inside a data directory.
Schemas are declared rather than inferred so that a drifted file fails at the
scan instead of producing silently different types downstream, and so that
Catalyst prunes unread columns at the file reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
_GEOM = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])


def _record(fields: T.StructType) -> T.StructType:
    """Paged-API record shape: identifiers, timestamp and a nested ``fields``."""
    return T.StructType(
        [
            T.StructField("recordid", T.StringType()),
            T.StructField("datasetid", T.StringType()),
            T.StructField("record_timestamp", T.TimestampType()),
            T.StructField("fields", fields),
        ]
    )


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


TREE_SCHEMA = T.StructType(
    [T.StructField("idbase", T.LongType())]
    + _strings(
        "typeemplacement", "domanialite", "arrondissement", "complementadresse", "numero", "adresse",
        "idemplacement", "libellefrancais", "genre", "espece", "varieteoucultivar",
    )
    + [T.StructField("circonferenceencm", T.IntegerType()), T.StructField("hauteurenm", T.IntegerType())]
    + _strings("stadedeveloppement", "remarquable")
    + [T.StructField("geo_point_2d", _POINT), T.StructField("record_timestamp", T.TimestampType())]
)

GREEN_SCHEMA = _record(
    T.StructType(
        [T.StructField("nsq_espace_vert", T.LongType())]
        + _strings("nom_ev", "type_ev", "categorie", "adresse_codepostal")
        + [
            T.StructField("surface_totale_reelle", T.DoubleType()),
            T.StructField("annee_ouverture", T.IntegerType()),
            T.StructField("ouvert_ferme", T.StringType()),
            T.StructField("geom", _GEOM),
        ]
    )
)

COOLING_SCHEMA = _record(
    T.StructType(
        _strings(
            "identifiant", "nom", "type", "arrondissement", "adresse", "ouvert_24h", "horaires_periode",
            "statut_ouverture", "canicule_ouverture", "ouverture_estivale_nocturne", "proposition_usager",
        )
        + [T.StructField("geo_point_2d", _POINT)]
    )
)

DISTRICT_SCHEMA = _record(
    T.StructType(
        [T.StructField("c_ar", T.IntegerType()), T.StructField("c_arinsee", T.IntegerType())]
        + _strings("l_ar", "l_aroff")
        + [
            T.StructField("surface", T.DoubleType()),
            T.StructField("perimetre", T.DoubleType()),
            T.StructField("n_sq_ar", T.LongType()),
            T.StructField("geom", _GEOM),
        ]
    )
)

AIR_SCHEMA = _record(
    T.StructType(
        [T.StructField("annee", T.IntegerType())]
        + [
            T.StructField(f"ind_jour_qa_{c}", T.IntegerType())
            for c in ("bonne", "moyenne", "degradee", "mauvaise", "tres_mauvaise", "extremement_mauvaise")
        ]
    )
)

API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("rows_requested", T.IntegerType()),
        T.StructField("nhits", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "tree_records": TREE_SCHEMA,
    "green_space_records": GREEN_SCHEMA,
    "cooling_site_records": COOLING_SCHEMA,
    "district_records": DISTRICT_SCHEMA,
    "air_quality_records": AIR_SCHEMA,
    "api_pages": API_PAGES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class RawTables:
    """Lazy readers for the raw datasets in one data directory."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.data_dir, name))

    def trees(self) -> DataFrame:
        return self.read("tree_records")

    def green(self) -> DataFrame:
        return self.read("green_space_records")

    def cooling(self) -> DataFrame:
        return self.read("cooling_site_records")

    def districts(self) -> DataFrame:
        return self.read("district_records")

    def air(self) -> DataFrame:
        return self.read("air_quality_records")

    def pages(self) -> DataFrame:
        return self.read("api_pages")

    def export_lines(self) -> DataFrame:
        return self.read("export_lines")
