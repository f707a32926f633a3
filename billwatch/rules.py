"""Fixed business parameters of the audit, in one place."""

# The incentive item: billed with a service for a patient under 16 or over 65.
INCENTIVE_ITEM = "10990"

# Age bands, in years.  The invoice check keeps ages above 65 or below 16; the
# patient-day check keeps ages of at least 66 or below 16.  Ages from 65 to 66
# therefore pass the first check but never the second, which is deliberate:
# both thresholds are kept as separate parameters.
CHILD_BELOW = 16.0
SENIOR_ABOVE = 65.0
SENIOR_FROM = 66.0

# Days in a mean Gregorian year; ages are elapsed days divided by this.
DAYS_PER_YEAR = 365.2425

# Day/month/year text with one- or two-digit day and month and a four-digit year.
DATE_PATTERN = "d/M/yyyy"
REPORT_DATE_PATTERN = "dd/MM/yyyy"

# Characters trimmed before a text is read as a number.
WHITESPACE = " \t\r\n\f\u000b"

# Field texts a CSV loader turns into null.  The audit loaders use the short
# list; the folder scans use the long one.
AUDIT_NULL_TOKENS = ("", "NA", "N/A", "NULL")
SCAN_NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")

# Labels of the invoice match: a service line with an incentive on its invoice,
# one without, and an incentive without a service (never produced by the match).
LABEL_BILLED = "10990 Billed"
LABEL_MISSING = "No 10990"
LABEL_ORPHAN = "No Matching Item for 10990"

# Column names and report headers of the worklist, in report order.
WORKLIST_COLUMNS = (
    ("file", "File"),
    ("patient", "Patient"),
    ("invoice", "Invoice"),
    ("item", "Item"),
    ("service_date", "Service Date"),
    ("date_of_birth", "Date of Birth"),
    ("account_payer_type", "Account Payer Type"),
    ("document", "Document"),
    ("staff", "Staff"),
    ("transaction_type", "Transaction Type"),
    ("transaction_status", "Transaction Status"),
    ("amount", "Amount"),
    ("fee_type", "Fee Type"),
    ("analysis_group", "Analysis Group"),
    ("billed_10990", "10990 Billed (Y/N)"),
    ("processed_by", "Processed By (Initials)"),
    ("notes", "Notes"),
)

# Exclusion list names in the exclusion_codes table.
EXCLUDED_ITEMS_LIST = "item"
EXCLUDED_FEE_TYPES_LIST = "fee_type"

# Days after the billing date beyond which a row counts as exported late.
LATE_EXPORT_DAYS = 14
STREAM_LATE_DAYS = 28
