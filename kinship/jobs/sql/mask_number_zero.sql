-- Identifiers tagged as identifiers show 0.
SELECT id, 0::BIGINT AS nhs_number FROM patient_master
