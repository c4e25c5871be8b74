"""Schema definitions for the eight source extracts, the crop groups and the panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

# Default year range of the panel.
FIRST_YEAR = 2019
CURRENT_YEAR = 2025

PASS, FAIL = "Pass", "Fail"
OUTCOME_LABELS = {0: PASS, 1: FAIL}

# The value that represents "yes" in the farm register.
YES = "Ja"


class Field(NamedTuple):
    """A required source file header with its target column name and SQL type."""

    header: str
    name: str
    type: str


Layout = Mapping[str, Sequence[Field]]

# Maps crop group labels in the extracts to panel column names.
CROP_NAMES = {
    "Dauerkulturen": "perennials",
    "Andere Elemente": "elements",
    "Brotgetreide": "breadCereals",
    "Dauergrünflächen": "perennialGrassland",
    "Flächen ausserhalb der LN": "nonAgArea",
    "Kartoffeln": "potatos",
    "Ölsaaten": "oilseeds",
    "Silomais": "siloMaize",
    "Weitere Flächen innerhalb der LN": "otherAgArea",
    "BFF Elemente": "BFFelements",
    "Futtergetreide": "fodderCereals",
    "Körnerleguminosen": "legumes",
    "Körnermais": "grainMaize",
    "Kunstwiesen": "artificialGrassland",
    "Zuckerrüben": "sugarBeets",
    "Kulturen in ganzjährig geschütztem Anbau": "protectedCrops",
    "Spezialkulturen": "specialCrops",
    "Saat- und Pflanzgut": "seedMaterials",
    "Übrige offene Ackerfläche": "otherArea",
    "Nachwachsende Rohstoffe": "renewals",
    "Futterrüben": "fodderBeets",
    "Flächen im Sömmerungsgebiet": "alps",
}

# Maps animal group headers in the two herd extracts to column names.
ANIMAL_NAMES = {
    "Andere Raufutter verzehrende Nutztiere": "roughage",
    "Andere Tiere": "other_animals",
    "Hobbytierhaltung (Liebhabertiere)": "hobby_pets",
    "Kaninchengattung": "rabbits",
    "Nutzgeflügel": "poultry",
    "Pferdegattung": "horses",
    "Rindergattung und Wasserbüffel": "cattle",
    "Schafgattung": "sheep",
    "Schweinegattung": "pigs",
    "Übriges Geflügel": "other_poultry",
    "Ziegengattung": "goats",
}

_HERD_FIELDS = (
    Field("BBS_ID", "farm_no", "bigint"),
    Field("Jahr", "survey_year", "int"),
    *(Field(header, name, "string") for header, name in ANIMAL_NAMES.items()),
)

# Required headers for each extract, spelled exactly as in the source files.
EXTRACT_LAYOUT: Layout = {
    "inspections": (
        Field("Betrieb Nummer", "farm_no", "bigint"),
        Field("Kontrolldatum", "inspection_date", "string"),
        Field("Type", "inspection_type", "string"),
        Field("v_theme", "theme", "string"),
        Field("CurrentPercentFail", "current_fail", "double"),
        Field("PreviousPercentFail", "previous_fail", "double"),
    ),
    "farm_structure": (
        Field("BBS ID (as number)", "farm_no", "bigint"),
        Field("Jahr", "survey_year", "int"),
        Field("KT_ID_B", "cantonal_id", "string"),
        Field("Betriebsform neu", "farm_type", "string"),
        Field("LegalForm", "legal_form", "string"),
        Field("Kanton", "canton", "string"),
        Field("Zone neu", "farm_zone", "string"),
        Field("ha LN", "ln_ha", "string"),
        Field("SAK", "sak", "string"),
        Field("GVE total", "gve", "string"),
        Field("Hat DZ", "dz", "string"),
        Field("Hat SB", "sb", "string"),
        Field("Nachweis erfüllt", "proof_met", "string"),
        Field("Hat Biobeiträge", "organic", "string"),
        Field("Erhebungsnorm erfüllt", "survey_std_met", "string"),
        Field("Jahrgang BL", "farmer_birth_year", "string"),
        Field("Gründungsjahr", "founding_year", "string"),
        Field("Hat Strukturen", "has_structures", "int"),
        Field("Hat Strukturen im Sömmerungsgebiet", "has_summer_structures", "int"),
    ),
    "nutrient_flows": (
        Field("KT_ID_B", "cantonal_id", "string"),
        Field("Jahr", "survey_year", "int"),
        Field("Kanton", "canton", "string"),
        Field("Hofdünger Anz. Lieferungen tot", "hof_deliv", "double"),
        Field("Hofdünger Bilan kg Nges", "hof_ntot", "double"),
        Field("Hofdünger Bilan kg Nverf", "hof_neff", "double"),
        Field("Hofdünger Bilan kg P205", "hof_p205", "double"),
        Field("Hofdünger Bilan kg K2O", "hof_k2o", "double"),
        Field("Hofdünger Bilan kg Mg", "hof_mg", "double"),
        Field("Recyclingdünger Anz. Lieferungen tot", "rec_deliv", "double"),
        Field("Recyclingdünger Bilan kg Nges", "rec_ntot", "double"),
        Field("Recyclingdünger Bilan kg Nverf", "rec_neff", "double"),
        Field("Recyclingdünger Bilan kg P205", "rec_p205", "double"),
        Field("Recyclingdünger Bilan kg K2O", "rec_k2o", "double"),
        Field("Recyclingdünger Bilan kg Mg", "rec_mg", "double"),
    ),
    "milk_records": (
        Field("BBS ID (as number)", "farm_no", "bigint"),
        Field("Jahr", "survey_year", "int"),
        Field("Milch kg", "milk_kg", "string"),
    ),
    "land_use": (
        Field("BBS_ID", "farm_no", "bigint"),
        Field("Jahr", "survey_year", "int"),
        Field("Kanton", "canton", "string"),
        Field("Zone", "farm_zone", "string"),
        Field("Andere Elemente", "other_elements", "double"),
        Field("Bäume", "trees", "double"),
        Field("Flächen ausserhalb der LN", "non_ln_area", "double"),
        Field("Flächen mit Dauerkulturen", "perennial_crops_area", "double"),
        Field(
            "Flächen mit Kulturen in ganzjährig geschütztem Anbau",
            "protected_crops_area",
            "double",
        ),
        Field("Grünfläche", "grass_area", "double"),
        Field("Offene Ackerfläche", "open_arable_area", "double"),
        Field("Weitere Flächen innerhalb der LN", "other_ln_area", "double"),
        Field("Total", "total_area", "double"),
    ),
    "crop_areas": (
        Field("BBS ID (as number)", "farm_no", "bigint"),
        Field("Jahr", "survey_year", "int"),
        Field("Kultur++", "crop_label", "string"),
        Field("ha", "ha", "string"),
    ),
    "animals_year_round": _HERD_FIELDS,
    "animals_summering": _HERD_FIELDS,
}

HERD_EXTRACTS = ("animals_year_round", "animals_summering")

# Mappings from extract column names to panel column names.
REGISTER_CATEGORIES = {
    "farm_type": "farmType",
    "legal_form": "legalForm",
    "canton": "canton",
    "farm_zone": "zone",
    "dz": "DZ",
    "sb": "SB",
    "proof_met": "proofMet",
    "organic": "organic",
    "survey_std_met": "surveyStdMet",
}
REGISTER_MEASURES = {"ln_ha": "LN", "sak": "SAK", "gve": "GVE"}
REGISTER_YEARS = {
    "farmer_birth_year": "farmerBirthYear",
    "founding_year": "foundingYear",
}
NUTRIENT_NAMES = {
    "hof_deliv": "hofDeliv",
    "hof_ntot": "hofNtot",
    "hof_neff": "hofNeff",
    "hof_p205": "hofP205",
    "hof_k2o": "hofK2O",
    "hof_mg": "hofMg",
    "rec_deliv": "recDeliv",
    "rec_ntot": "recNtot",
    "rec_neff": "recNeff",
    "rec_p205": "recP205",
    "rec_k2o": "recK2O",
    "rec_mg": "recMg",
}
AREA_NAMES = {
    "trees": "trees",
    "non_ln_area": "nonLNarea",
    "perennial_crops_area": "perennialCropsArea",
    "protected_crops_area": "protectedCropsArea",
    "grass_area": "grassArea",
    "open_arable_area": "openArableArea",
    "other_ln_area": "otherLNarea",
}

# The panel's 76 columns, grouped by subject.
OUTCOME_COLUMNS = ("result", "previous")
INSPECTION_COLUMNS = ("ID", "farm", "date", "year", "type", "theme", *OUTCOME_COLUMNS)
STRUCTURE_COLUMNS = (
    *REGISTER_CATEGORIES.values(),
    *REGISTER_MEASURES.values(),
    *REGISTER_YEARS.values(),
    "structures",
)
NUTRIENT_COLUMNS = tuple(NUTRIENT_NAMES.values())
AREA_COLUMNS = tuple(AREA_NAMES.values())
CROP_COLUMNS = tuple(CROP_NAMES.values())
ANIMAL_COLUMNS = tuple(ANIMAL_NAMES.values())

_ACTIVITY_COLUMNS = (
    *NUTRIENT_COLUMNS,
    "milk",
    *AREA_COLUMNS,
    *CROP_COLUMNS,
    *ANIMAL_COLUMNS,
)
ATTRIBUTE_COLUMNS = (*STRUCTURE_COLUMNS, *_ACTIVITY_COLUMNS)
MEASURE_COLUMNS = (*REGISTER_MEASURES.values(), *_ACTIVITY_COLUMNS)
PANEL_COLUMNS = (*INSPECTION_COLUMNS, *ATTRIBUTE_COLUMNS)
PANEL_PREDICTORS = ("year", "type", "theme", "previous", *ATTRIBUTE_COLUMNS)
PSEUDONYM_COLUMNS = ("ID", "farm")
STRUCTURE_CATEGORIES = (*REGISTER_CATEGORIES.values(), "structures")
CATEGORY_COLUMNS = ("year", "type", "theme", *OUTCOME_COLUMNS, *STRUCTURE_CATEGORIES)

# Raw identifier columns from the extracts that must never be written to a panel.
RAW_IDENTIFIERS = frozenset({"farm_no", "cantonal_id"})
