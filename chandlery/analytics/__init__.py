"""Reports and models built on the candle fact table and the dislocation table."""
