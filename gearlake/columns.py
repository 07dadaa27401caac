"""Shared catalogue column names and keys. Column names are in Portuguese, as in the source data.

A product's seller code (``codigo``) appears as an ``alias`` of one or more manufacturer codes
(``codigo_fabricante``), and each manufacturer code maps to the vehicles it fits.
"""

CODE = "codigo_fabricante"
LOAD_TIME = "dt_insert"

ALIAS_FIELDS = [CODE, "alias"]

# Composite product key: name, manufacturer, seller code, pack contents and category.
PRODUCT_KEY = ["nome_sku", "fabricante", "codigo", "composicao", "categoria"]
ATTRIBUTE_FIELDS = [*PRODUCT_KEY, "nome_atributo", "valor_atributo"]

# Numeric attributes: height, length, width, coil count, gross weight and net weight.
DIMENSIONS = ["altura_cm", "comprimento_cm", "largura_cm"]
COILS = "numero_de_espirais"
GROSS_WEIGHT = "peso_bruto_kg"
NET_WEIGHT = "peso_liquido_kg"
MEASURES = [*DIMENSIONS, COILS, GROSS_WEIGHT, NET_WEIGHT]

# Make and model, then model year.
VEHICLE = ["marca", "modelo"]
VEHICLE_YEAR = [*VEHICLE, "ano"]

# Inclusive range of valid model years.
PLAUSIBLE_YEARS = (1900, 2100)

# Fields of a compatibility service record; ``complemento`` holds the trims that the part fits.
VEHICLE_FIELDS = [CODE, "fabricante", "marca", "modelo", "ano", "complemento"]

# Natural key of a fitment. The fields are hashed in this order to produce its id.
FITMENT_KEY = ["ano", "complemento", CODE, "marca", "modelo"]
