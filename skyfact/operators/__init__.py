"""DataFrame -> DataFrame operators: cleaning, keys, warehouse tables,
reports, data checks, estimates, network analyses and the delay model."""
