"""End-to-end jobs: table reports, text-file jobs, warehouse tables."""
