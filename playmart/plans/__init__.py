"""Jobs: warehouse pipelines, reports, analytics and data-quality checks."""
