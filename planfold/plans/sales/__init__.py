"""Sales reporting on terminals, channels, stock, sellers and the field force."""
