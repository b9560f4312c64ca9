"""DataFrame-to-DataFrame analyses, audits and hygiene operators."""
