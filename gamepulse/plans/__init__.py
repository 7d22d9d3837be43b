"""Multi-stage batch jobs: loading, publishing KPI tables and the nightly refresh."""
