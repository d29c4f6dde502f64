from pulseloom.cli import main

main()
