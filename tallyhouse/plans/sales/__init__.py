"""Order to cash: orders, deliveries and invoices."""
