"""Column names, explicit input schemas and the constants of a settlement.

The Spanish column names are what the settlement's inputs and outputs are
called, so they are kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Spreadsheet null tokens: a text cell equal to one of these (whole cell, no
# trimming, case-sensitive) is read as a missing value.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Material classes that the settlement totals per order group, in output order.
MATERIALS = ("ANTENA", "DECO_HD", "DECO_IPTV", "MODEM", "BASEPORT", "CABLE_UTP_W")
# Wire classes; read as 0 by the standard settlement, totalled by the wire variant.
WIRES = ("ALAMBRE_EXT", "ALAMBRE_INT")

# Transfer subtypes on which a customer-side movement is billable.
TRANSFER_SUBTYPES = ("TRASLADOBA", "TRASLADOVOIBA", "TRASLADOVOIBATV")

# Mapping classes that mean "ignore this item".
IGNORED_CLASS = "NA"

# Default value of the smart-TV flag of a closure.
SMART_TV_DEFAULT = "No"

CIERRES = T.StructType([
    T.StructField("PET_ATIS", T.StringType()),
    T.StructField("TIPO_DE_ORDEN", T.StringType()),
    T.StructField("SUBTIPO_DE_ORDEN", T.StringType()),
    T.StructField("XA_ACCESS_TECHNOLOGY", T.StringType()),
    T.StructField("XA_ACTUACION", T.StringType()),
    T.StructField("CIUDAD", T.StringType()),
    T.StructField("DEPARTAMENTO", T.StringType()),
    T.StructField("EXTERNAL_ID", T.StringType()),
    T.StructField("FECHA_DE_CIERRE_FINAL", T.TimestampNTZType()),
    T.StructField("NOMBRE_TECNICO", T.StringType()),
    T.StructField("A_SMART_TV_CABLEADO", T.StringType()),
])

CONSUMO = T.StructType([
    T.StructField("PET_ATIS", T.StringType()),
    T.StructField("TIPO_DE_ORDEN", T.StringType()),
    T.StructField("SUBTIPO_DE_ORDEN", T.StringType()),
    T.StructField("XA_ACCESS_TECHNOLOGY", T.StringType()),
    T.StructField("TIPO_TRANSACCION", T.StringType()),
    T.StructField("DESCRIPCION", T.StringType()),
    T.StructField("DESC_TIPO_EQUIPO", T.StringType()),
    T.StructField("CANTIDAD", T.DoubleType()),
    T.StructField("ACTUACION", T.StringType()),
    T.StructField("CODIGO", T.LongType()),
    T.StructField("SERIAL", T.StringType()),
    T.StructField("FECHA_DE_CIERRE_FINAL", T.TimestampNTZType()),
    T.StructField("EXTERNAL_ID", T.StringType()),
    T.StructField("FAMILIA", T.StringType()),
    T.StructField("DEPARTAMENTO", T.StringType()),
    T.StructField("TIPO", T.StringType()),
    T.StructField("MODELO", T.StringType()),
    T.StructField("TIPO_INGRESO_SAP", T.StringType()),
])

HOMOLOGADO = T.StructType([
    T.StructField("DESCRIPCION", T.StringType()),
    T.StructField("DESC_TIPO_EQUIPO", T.StringType()),
    T.StructField("HOMOLOGADO", T.StringType()),
])

BAREMO = T.StructType([
    T.StructField("MEDIO_DE_ACCESO", T.StringType()),
    T.StructField("TIPOORDENFINAL", T.StringType()),
    T.StructField("SUBTIPOORDENFINAL", T.StringType()),
    T.StructField("CONCEPTO", T.StringType()),
    T.StructField("PUNTOS", T.DoubleType()),
    T.StructField("VALOR_CLASE", T.DoubleType()),
])

# Headers that the tariff's workbook spells with blanks.
HEADER_ALIASES = {"MEDIO DE ACCESO": "MEDIO_DE_ACCESO", "VALOR CLASE": "VALOR_CLASE"}

INPUT_SCHEMAS = {
    "cierres": CIERRES,
    "consumo": CONSUMO,
    "homologado": HOMOLOGADO,
    "baremo": BAREMO,
}

# Columns each input must carry for a settlement (optional columns are absent).
REQUIRED_COLUMNS = {
    "cierres": ("PET_ATIS", "TIPO_DE_ORDEN", "SUBTIPO_DE_ORDEN", "XA_ACCESS_TECHNOLOGY",
                "XA_ACTUACION", "CIUDAD", "DEPARTAMENTO", "EXTERNAL_ID",
                "FECHA_DE_CIERRE_FINAL", "NOMBRE_TECNICO"),
    "consumo": ("PET_ATIS", "TIPO_DE_ORDEN", "SUBTIPO_DE_ORDEN", "XA_ACCESS_TECHNOLOGY",
                "TIPO_TRANSACCION", "DESCRIPCION", "DESC_TIPO_EQUIPO", "CANTIDAD"),
    "homologado": ("DESCRIPCION", "DESC_TIPO_EQUIPO", "HOMOLOGADO"),
    "baremo": ("MEDIO_DE_ACCESO", "TIPOORDENFINAL", "SUBTIPOORDENFINAL", "CONCEPTO",
               "PUNTOS", "VALOR_CLASE"),
}

# Grouping key of the material totals.
MATERIAL_KEY = ("PET_ATIS", "TIPO_DE_ORDEN", "SUBTIPO_DE_ORDEN", "XA_ACCESS_TECHNOLOGY")

# Columns of a prepared closure, in the order the settlement reports them.
ORDER_COLUMNS = (
    "PET_ATIS", "TIPO_DE_ORDEN", "SUBTIPO_DE_ORDEN", "MEDIO_DE_ACCESO", "CIUDAD",
    "DEPARTAMENTO", "ACTUACION", "EXTERNAL_ID", "FECHA_DE_CIERRE_FINAL",
    "NOMBRE_TECNICO", "A_SMART_TV_CABLEADO",
)

# Columns of a cleaned closure, in the order the preparation step emits them.
CLOSURE_COLUMNS = (
    "TIPO_DE_ORDEN", "SUBTIPO_DE_ORDEN", "PET_ATIS", "CIUDAD", "DEPARTAMENTO",
    "ACTUACION", "MEDIO_DE_ACCESO", "EXTERNAL_ID", "FECHA_DE_CIERRE_FINAL",
    "NOMBRE_TECNICO", "A_SMART_TV_CABLEADO",
)

# Tariff columns: the key shared with orders, the concept and the two prices.
TARIFF_KEY = ("MEDIO_DE_ACCESO", "TIPOORDENFINAL", "SUBTIPOORDENFINAL")

# Order of the preview and of the settlement's own line order, after rule position.
LINE_ORDER = (
    "TIPO_DE_ORDEN", "SUBTIPO_DE_ORDEN", "PET_ATIS", "CIUDAD", "DEPARTAMENTO",
    "ACTUACION", "MEDIO_DE_ACCESO", "EXTERNAL_ID", "FECHA_DE_CIERRE_FINAL",
    "NOMBRE_TECNICO", "A_SMART_TV_CABLEADO",
)


def line_columns(materials=MATERIALS, with_invoice: bool = True) -> tuple[str, ...]:
    """Columns of a settlement line, in output order.

    Materials beyond the standard six (the wire variant) are placed after the
    invoice, so the standard columns keep their positions.
    """
    extra = tuple(m for m in materials if m not in MATERIALS)
    cols = ORDER_COLUMNS + MATERIALS + (
        "SEGMENT", "ATRIBUTO", "CANTIDAD", "PUNTOS", "VALOR_CLASE", "BAREMOS")
    if with_invoice:
        cols += ("FACTURA",)
    return cols + extra


LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORDER_COLUMNS[:8]]
    + [T.StructField("FECHA_DE_CIERRE_FINAL", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in ORDER_COLUMNS[9:]]
    + [T.StructField(m, T.DoubleType()) for m in MATERIALS]
    + [T.StructField("SEGMENT", T.StringType()), T.StructField("ATRIBUTO", T.StringType())]
    + [T.StructField(c, T.DoubleType())
       for c in ("CANTIDAD", "PUNTOS", "VALOR_CLASE", "BAREMOS", "FACTURA")]
)
