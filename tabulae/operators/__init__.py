"""DataFrame-to-DataFrame operators: relational helpers, quality audits, table changes, hierarchies."""
