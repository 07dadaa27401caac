"""Data quality audits and repairs: detect invalid data and trace where the catalogue drops rows."""
