"""The patient domain preset: view names, matching rules and column tags.

Operators are generic; everything specific to patients lives here.
"""

from __future__ import annotations

from kinship.config import Edge, MetadataCalc, MetadataConfig, MetadataField, Source
from kinship.operators.matching import MatchRule
from kinship.sources.catalog import TableSet, ViewCatalog, ViewDef

DOMAIN_ID = 1
DOMAIN_NAME = "patient"

# Views that the source registry and the join-edge table refer to by name.
PATIENT_VIEWS: dict[str, ViewDef] = {
    "current_patient": ViewDef("patient", "id"),
    "current_appointment": ViewDef("appointment", "id"),
    "current_assessment": ViewDef("assessment", "id"),
    "current_assessment_type": ViewDef("assessment_type", "id"),
    "private_client": ViewDef("private_client", "client_id", versioned=False),
}

# Match rules in waterfall order.  A rule's create step admits records whose
# keys are all set and whose ``require_null`` fields are all null, and copies
# the ``carry`` fields from the newest such record.
PATIENT_RULES: tuple[MatchRule, ...] = (
    MatchRule("identifier", ("nhs_number",), (),
              ("first_name", "last_name", "dob", "post_code", "email_address")),
    MatchRule("name_dob_postcode", ("first_name", "last_name", "dob", "post_code"), ("nhs_number",),
              ("email_address",)),
    MatchRule("email_dob", ("email_address", "dob"), ("nhs_number", "first_name", "last_name", "post_code"), ()),
)

# Where each person source keeps the identity fields, for jobs that inspect
# records without following the registry's settings.
IDENTITY_COLUMNS: dict[str, dict[str, str]] = {
    "patient": {"nhs_number": "nhs_number", "first_name": "first_name", "last_name": "last_name",
                "dob": "date_of_birth", "post_code": "post_code", "email_address": "email_address"},
    "private_client": {"nhs_number": "nnn", "first_name": "forename", "last_name": "surname", "dob": "dob",
                       "post_code": "post_code", "email_address": "email"},
}

# The roots of both sources, the way from patients to their care, and the
# treatment dates read off it, for jobs that do not follow the registry.
PATIENT_ROOT = Source(id=1, name="patient", enabled=True, priority=1, root_table_name="patient",
                      root_view_name="current_patient", uid_field="id", last_modified_ts_field="last_modified")
CLIENT_ROOT = Source(id=2, name="private_client", enabled=True, priority=2, root_table_name="private_client",
                     root_view_name="private_client", uid_field="client_id", last_modified_ts_field="lmd")
CARE_EDGES: tuple[Edge, ...] = (
    Edge(1, 1, "current_patient", "id", "current_appointment", "patient_id", 1),
    Edge(2, 1, "current_appointment", "id", "current_assessment", "appointment_id", 2),
)
TREATMENT_DATES = MetadataConfig(
    fields=(MetadataField(1, "treatment_start_date", "MIN"), MetadataField(2, "latest_discharge_date", "MAX")),
    calcs=(MetadataCalc(1, 1, 1, "MIN(current_appointment.actual_date)"),
           MetadataCalc(2, 2, 1, "MAX(current_assessment.actual_date)"),
           MetadataCalc(3, 1, 2, "MIN(CAST(root.lmd AS DATE))")))

# Column tags of the golden-record table.
MASTER_TAGS: dict[str, str] = {
    "nhs_number": "DEFAULT_KEEPLENGTH",
    "first_name": "DEFAULT_FIRSTNAME",
    "last_name": "DEFAULT_LASTNAME",
    "dob": "DEFAULT_DATE",
    "post_code": "DEFAULT",
    "email_address": "DEFAULT_EMAIL",
}

# Column tags used when the current patient extract is shared with analysts.
PATIENT_EXTRACT_TAGS: dict[str, str] = {
    "nhs_number": "DEFAULT_NHSNUMBER",
    "first_name": "DEFAULT_INITIAL",
    "last_name": "DEFAULT_INITIAL",
    "date_of_birth": "DEFAULT_DATE",
    "date_of_death": "DEFAULT_DATE",
    "post_code": "DEFAULT",
    "email_address": "DEFAULT",
}

# Declared column lengths of the landing tables, in characters.
DECLARED_LENGTHS: dict[str, dict[str, int]] = {
    "patient": {"first_name": 255, "last_name": 255, "post_code": 10, "email_address": 500},
    "appointment": {"clinician_name": 1000},
    "assessment_type": {"assessment_type": 100, "assessment_description": 1000},
}

EXTRACT_TABLES: tuple[str, ...] = ("patient", "appointment", "assessment", "assessment_type")
LANDED_TABLES: tuple[str, ...] = (*EXTRACT_TABLES, "private_client")
PERSON_SOURCES: tuple[str, ...] = ("patient", "private_client")


def catalog(tables: TableSet) -> ViewCatalog:
    return ViewCatalog(tables, PATIENT_VIEWS)
