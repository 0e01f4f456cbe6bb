"""Generic DataFrame transformations that do not depend on the site's table schemas."""
