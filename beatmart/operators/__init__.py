"""Generic DataFrame operators with no search or census area domain logic."""
