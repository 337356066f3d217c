"""Business reports over orders, customers and inventory."""
