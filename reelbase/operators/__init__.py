"""Film and award business logic, implemented as DataFrame transformations."""
