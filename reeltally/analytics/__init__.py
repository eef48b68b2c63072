"""Read-only reports, audits and models over the revenue and enrichment tables."""
