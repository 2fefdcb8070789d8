"""Multi-step jobs: staging, warehouse build and export, loading, reports,
incremental cleaning and current-state merges."""
