"""DataFrame operators: transformations from sheets to tables, and reusable building blocks for reports."""
