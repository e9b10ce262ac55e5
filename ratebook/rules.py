"""Business constants for the tariff report.

The allow-lists for the fact extracts are configured in the `code_profiles` table.
"""

# Profile names in the code_profiles table.
GENERAL = "general"
FINANCIAL = "financial"
B1 = "b1"

# Maps legacy consumer unit codes to the newer codes used in the report.
CONSUMER_UNIT_RECODES = {69: 1000041, 396: 1000042, 5216: 1000040}

# Uploads with this version or higher are trials and are never used as a process's result.
FIRST_TRIAL_VERSION = 100

# The act type that closes a regular process, and the prefix for resolution labels.
ORDINARY_ACT_TYPE = "Ordinário"
RESOLUTION_PREFIX = "REH "

# Registry codes (agent_alt_id) of the agents on the B1 resolution list.
B1_LIST_ALT_ID_UPPER_BOUND = 200
B1_LIST_EXTRA_ALT_IDS = (220,)

# Filter values for the published standard residential tariff in the year's regular process.
ORDINARY_EVENT_CODE = 0
RESIDENTIAL_CLASS = {
    "tariff_base": "Tarifa de Aplicação",
    "subgroup_name": "b1",
    "modality": "convencional",
    "class_name": "residencial",
    "subclass_name": "residencial",
    "detail": "não se aplica",
}

# Filter values for the network tariffs included in the report.
NETWORK_TARIFF_CODE_PART = "050100101"
NETWORK_TARIFF_ALLOWED = {
    "time_band": (1, 2, 4),
    "unit1": (2, 3),
    "unit2": (2,),
    "unit3": (2, 3),
    "base_code": (5,),
}
