"""Declared schemas of the telemetry tables and a typed loader.

Schemas are fixed and declared, never inferred: a scan reads only the columns
a plan needs and Parquet receives the pushed filters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEC = T.DecimalType(18, 6)
TS = T.TimestampType()
L = T.LongType()
S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "campo": _schema(("id_campo", L), ("nombre", S), ("ubicacion", S), ("superficie", DEC)),
    "lote": _schema(("id_lote", L), ("id_campo", L), ("nombre", S), ("superficie", DEC)),
    "sector": _schema(("id_sector", L), ("id_lote", L), ("nombre", S)),
    "pivote": _schema(
        ("id_pivote", L), ("id_campo", L), ("nombre", S), ("fabricante", S), ("modelo", S)
    ),
    "asignacion_pivote": _schema(
        ("id_asignacion", L), ("id_pivote", L), ("id_lote", L),
        ("fecha_inicio", TS), ("fecha_fin", TS),
    ),
    "dispositivo": _schema(
        ("id_dispositivo", L), ("id_tipo", L), ("tipo", S), ("categoria", S),
        ("fabricante", S), ("modelo", S), ("numero_serie", S), ("dev_eui", S),
        ("app_eui", S), ("app_key", S), ("at_pin", S), ("ota_pin", S),
        ("intervalo_transmision", T.IntegerType()), ("estado_operativo", S),
        ("estado_comunicacion", S),
    ),
    "instalacion_dispositivo": _schema(
        ("id_instalacion", L), ("id_dispositivo", L), ("id_campo", L), ("id_sector", L),
        ("id_pivote", L), ("fecha_inicio", TS), ("fecha_fin", TS),
    ),
    "medicion": _schema(
        ("id_medicion", L), ("id_dispositivo", L), ("id_gateway", L), ("fecha_hora", TS),
        ("valores_medidos", S), ("rssi", DEC), ("snr", DEC), ("contador_mensajes", L),
    ),
    "uplink": _schema(
        ("recibido", TS), ("gateway_eui", S), ("dev_eui", S), ("fecha_hora", TS),
        ("contador_mensajes", L), ("valores_medidos", S), ("rssi", T.DoubleType()),
        ("snr", T.DoubleType()),
    ),
    "regla_alarma": _schema(
        ("id_regla", L), ("clave_json", S), ("descripcion", S), ("umbral_inferior", DEC),
        ("umbral_superior", DEC), ("habilitada", T.BooleanType()), ("id_tipo", L),
    ),
    "usuario": _schema(
        ("id_usuario", L), ("nombre", S), ("apellido", S), ("email", S), ("contrasena", S),
        ("perfil", S), ("campos", T.ArrayType(L)),
    ),
    "registro_cambios": _schema(
        ("id_registro", L), ("fecha_hora", TS), ("usuario_bd", S), ("usuario_app", L),
        ("direccion_ip", S), ("tabla", S), ("operacion", S), ("clave_registro", S),
        ("datos_anteriores", S), ("datos_nuevos", S), ("columnas_modificadas", T.ArrayType(S)),
    ),
}

# The twelve tables of the model, in the order they are documented.
TABLE_NAMES = list(SCHEMAS)


def table_path(folder: str, name: str) -> str:
    """Location of one table: ``<folder>/<name>.parquet`` (a file or a folder)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Typed scan of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the telemetry tables of one folder: ``t.medicion``.

    Frames may also be supplied directly (``Tables.of(spark, medicion=df)``),
    which is how tests build small inputs.  Each table is scanned at most once
    per ``Tables`` object so self-joins share one relation in the plan.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy in which one table is replaced, e.g. by a scoped or new snapshot."""
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.folder, frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = scan_table(self.spark, self.folder, name)
        return self._frames[name]

    def stored_columns(self, name: str) -> list[str]:
        """The columns a table really has in its files, whatever schema is declared."""
        if name in self._frames or self.folder is None:
            return self.table(name).columns
        return self.spark.read.parquet(table_path(self.folder, name)).columns

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
