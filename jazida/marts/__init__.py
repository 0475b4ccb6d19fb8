"""Tables and reports for analysts, built on the conformed orders and events."""
