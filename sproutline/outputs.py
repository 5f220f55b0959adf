"""Output table and file names for both stages. Downstream charts and their users depend on these names."""

MEASUREMENT_TABLE = "antropometrias_nacimiento_evoluciones"
PATIENT_TABLE = "pacientes"
ENRICHED_PATIENT_TABLE = "pacientes_alim_ox"
NULL_AUDIT = "null_audit"
DUPLICATE_AUDIT = "duplicate_audit"
UNIDENTIFIED_DOCUMENTS = "unidentified_documents"
CLEANING_REPORT = "reporte.txt"

BAND_TABLE = "ant_interpoladas_rangos"
FLAGGED_PATIENT_TABLE = "pacientes_banderas"
VALIDATION_FAILURES = "validation_failures"
VALIDATION_REPORT = "reporte_antropometrias.txt"
REJECTED_CURVE_LINES = "rejected_curve_lines"
APPLIED_DEVIATIONS = "applied_sd_curves"
APPLIED_PERCENTILES = "applied_percentile_curves"
