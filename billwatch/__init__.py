"""billwatch: a Spark library that audits clinic billing exports.

Patients under 16 or over 65 should have the incentive item billed alongside
each attended service.  The library loads raw billing, attendance and
health-care-card exports, converts their text to typed columns, reconciles
service lines against incentive lines by invoice and by patient-day count, and
produces a worklist of possibly missed incentive billings for staff to review.

Every step is a function from DataFrames to a DataFrame, built from Spark's
own operators so that Catalyst and adaptive execution plan the work.
"""

__version__ = "0.1.0"
