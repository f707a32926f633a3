"""End-to-end audits and reports built from the operators."""
