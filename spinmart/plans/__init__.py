"""Load plans: end-to-end pipelines from raw inputs to a populated star schema."""
