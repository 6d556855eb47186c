"""Entity resolution for accidents, people and vehicles, and analysis of the networks that connect them."""
