"""Declared schemas and value sets of the session data model."""

from pyspark.sql import types as T

# A session document as the store exports it, in export column order.
QUESTION_SCHEMA = T.StructType([
    T.StructField("Quantos_dias_suspeitando_covid", T.LongType(), True),
    T.StructField("Teve_contato_com_alguem_de_covid", T.BooleanType(), True),
])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType(), True)]), True),
    T.StructField("client_id", T.StringType(), True),
    T.StructField("client_name", T.StringType(), True),
    T.StructField("user_ID", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("channel", T.StringType(), True),
    T.StructField("symptoms", T.ArrayType(T.StringType(), True), True),
    T.StructField("services", T.StringType(), True),
    T.StructField("questions", T.ArrayType(QUESTION_SCHEMA, True), True),
    T.StructField("diagnostic", T.StringType(), True),
    T.StructField("atendimento_humano", T.BooleanType(), True),
    T.StructField("nota_usuario", T.LongType(), True),
    T.StructField("created_at", T.StructType([T.StructField("$date", T.StringType(), True)]), True),
])

DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_SCHEMA.fields]

# The curated (silver and gold) session row: 14 nullable columns in this order.
GOLD_SCHEMA = T.StructType([
    T.StructField("mongo_id", T.StringType(), True),
    T.StructField("client_id", T.StringType(), True),
    T.StructField("client_name", T.StringType(), True),
    T.StructField("user_ID", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("channel", T.StringType(), True),
    T.StructField("services", T.StringType(), True),
    T.StructField("symptoms", T.ArrayType(T.StringType(), True), True),
    T.StructField("Quantos_dias_suspeitando_covid", T.LongType(), True),
    T.StructField("Teve_contato_com_alguem_de_covid", T.BooleanType(), True),
    T.StructField("diagnostic", T.StringType(), True),
    T.StructField("atendimento_humano", T.BooleanType(), True),
    T.StructField("nota_usuario", T.LongType(), True),
    T.StructField("created_at_utc", T.TimestampType(), True),
])

GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

# Columns every curated row must carry; the quality checks run over these.
MANDATORY_COLUMNS = list(GOLD_COLUMNS)

# The landed extraction file as registered by the landing process.
LANDED_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

# One row per time a session was passed to a human; ``handed_at`` is null when the user left before.
HANDOFF_SCHEMA = T.StructType([
    T.StructField("mongo_id", T.StringType(), True),
    T.StructField("handed_at", T.TimestampType(), True),
])

# Known values of the categorical fields, as the chatbot emits them.
CHANNELS = ["WhatsApp", "Telegram", "Site"]
SERVICES = ["exame_covid_online", "marcar_consulta_presencial", "marcar_consulta_online"]
DIAGNOSTICS = ["covid", "sinusite", "influenza", "adenovirus"]
SYMPTOMS = ["dor_de_cabeca", "tontura", "febre", "tosse", "diarreia"]

KNOWN_VALUES = {
    "channel": CHANNELS,
    "services": SERVICES,
    "diagnostic": DIAGNOSTICS,
    "symptoms": SYMPTOMS,
}

# Curated creation times are shown on the wall clock of this zone (UTC+3).
CURATED_ZONE = "+03:00"
