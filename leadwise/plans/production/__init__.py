"""Attribution of production step delays to material or labour."""
