-- The doctor records that have a licence.
SELECT *, ds_crm_nr || '-' || ds_crm_uf AS licence FROM medicos WHERE licence IS NOT NULL
