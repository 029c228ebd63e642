"""Jobs that load data between the warehouse layers, and the refresh that orchestrates them."""
