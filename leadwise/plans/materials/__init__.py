"""Material requirements and stock shortages for work orders."""
